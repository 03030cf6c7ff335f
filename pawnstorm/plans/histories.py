"""What accounts did before and around each game: features known before it starts, and sittings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions.dates import start_time
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.operators.earlier import with_earlier
from pawnstorm.operators.seats import seats
from pawnstorm.sources.dumps import read_games

MONTH_SECONDS = 30 * 86_400
LONGEST_BREAK = 3600


def features_before_games(games: DataFrame) -> DataFrame:
    """For both players of every game, what their earlier games tell before it starts.

    Only games with a strictly earlier start count, so a game changes no row of
    games that do not start after it.  Games of an account against itself are
    left out.  Games of the last 30 days are those before now less those before
    then: each seat also asks for its count at a moment 30 days ago.
    """
    columns = ["White", "Black", "WhiteElo", "BlackElo", "Result", "UTCDate", "UTCTime"]
    played = latest_games(games, columns).filter("White != Black").withColumn("at", F.unix_seconds(start_time())).filter("at IS NOT NULL")
    rows = seats(played, keep=["Site", "at"], with_points=True).withColumnRenamed("color", "player")
    rows = rows.select("Site", "player", "username", "opponent", "elo", "points", F.lit(1).alias("seat"), F.col("at"))
    then = rows.select(
        "Site", "player", "username", F.lit(None).cast("string").alias("opponent"), F.lit(None).cast("int").alias("elo"),
        F.lit(None).cast("double").alias("points"), F.lit(0).alias("seat"), (F.col("at") - MONTH_SECONDS).alias("at"),
    )
    is_seat = F.col("seat") == 1
    known = with_earlier(
        rows.unionByName(then),
        ["username"],
        {"games": F.col("seat"), "score": F.col("points"), "scored": F.when(F.col("points").isNotNull(), 1)},
        {"last_at": F.when(is_seat, F.col("at")), "last": F.when(F.col("elo").isNotNull(), F.struct("at", "Site", "elo"))},
    )
    merged = known.groupBy("Site", "player", "username").agg(
        F.sum(F.when(is_seat, F.col("games")).otherwise(-F.col("games"))).alias("games_30d"),
        F.max(F.when(is_seat, F.struct("games", "score", "scored", "last.elo", (F.col("at") - F.col("last_at")).alias("idle")))).alias("own"),
    )
    pairs = played.select("Site", "at", F.least("White", "Black").alias("one"), F.greatest("White", "Black").alias("other"))
    met = with_earlier(pairs, ["one", "other"], {"meetings": F.lit(1)}, {}).select("Site", F.col("meetings").cast("long").alias("meetings"))
    return merged.join(met, "Site").select(
        "Site",
        "player",
        "username",
        F.col("own.games").cast("long").alias("games_before"),
        F.col("games_30d").cast("long").alias("games_30d"),
        F.when(F.col("own.scored") > 0, F.col("own.score") / F.col("own.scored")).alias("mean_score"),
        F.col("own.elo").alias("last_rating"),
        F.col("own.idle").alias("idle_seconds"),
        "meetings",
    )


def sittings(games: DataFrame, longest_break: int = LONGEST_BREAK) -> DataFrame:
    """Group each account's games into sittings without a break of more than ``longest_break`` seconds between starts.

    Breaks are found within each hour first.  What is left per account is a
    few rows an hour, however much it plays, and those are put together across
    hours, days and months.  An unfinished game gives no points.
    """
    columns = ["White", "Black", "WhiteRatingDiff", "BlackRatingDiff", "Result", "UTCDate", "UTCTime"]
    played = latest_games(games, columns).withColumn("at", F.unix_seconds(start_time())).filter("at IS NOT NULL")
    change = F.when(F.col("color") == "White", F.col("WhiteRatingDiff")).otherwise(F.col("BlackRatingDiff"))
    rows = seats(played, keep=["at", "WhiteRatingDiff", "BlackRatingDiff"], with_points=True).select(
        "username", F.col("at").alias("first"), F.col("at").alias("last"), F.floor(F.col("at") / 3600).alias("hour"),
        F.lit(1).alias("games"), F.coalesce("points", F.lit(0.0)).alias("points"), change.alias("change"),
    )

    def join_up(parts: DataFrame, *keys: str) -> DataFrame:
        in_turn = Window.partitionBy(*keys).orderBy("first", "last")
        pause = F.col("first") - F.lag("last").over(in_turn)
        begins = parts.withColumn("begins", F.coalesce((pause > longest_break).cast("int"), F.lit(0)))
        numbered = begins.withColumn("number", F.sum("begins").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "number").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("games", "points", "change")]
        )

    whole = join_up(join_up(rows, "username", "hour"), "username")
    return whole.select(
        "username",
        F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds("last").alias("last_start"),
        "games",
        "points",
        F.col("change").alias("rating_change"),
    )


def pregame_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of both players of every game, from their earlier games only."""
    return features_before_games(read_games(spark, tables_dir))


def play_sessions(spark: SparkSession, tables_dir: str, max_gap: int = LONGEST_BREAK) -> DataFrame:
    """Every account's sittings with games, points and rating change."""
    return sittings(read_games(spark, tables_dir), max_gap)
