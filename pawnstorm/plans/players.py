"""Per-account reports: activity, ratings over time, streaks, opponents, countries.

One account (a bot) can play a large share of all games, so nothing here uses
a window or a join keyed by username over raw seats:

* plain statistics are aggregations, which combine partially on the map side;
* "first N seats" uses ``row_number() <= N``, which Spark plans with a
  per-partition group limit before the shuffle, so at most N rows per account
  and map task are shuffled;
* ordered scans (win streaks) run per account *and day* and the per-day
  summaries, bounded by the number of days, are combined per account;
* joins with the players table happen after seats are aggregated per
  username, when every username is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions.dates import game_month, in_utc, start_time
from pawnstorm.functions.scoring import white_points
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.operators.seats import seats
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.sources.dumps import read_games, read_table

TOP_PER_MONTH = 10
PROGRESS_GAMES = 20

_SEAT_GAME_COLUMNS = ["White", "Black", "WhiteElo", "BlackElo", "Result", "UTCDate", "UTCTime"]


def player_seats(games: DataFrame, with_points: bool = True) -> DataFrame:
    """Seats of deduplicated games with ``Site``, ``start``, ``UTCDate`` and points."""
    g = latest_games(games, _SEAT_GAME_COLUMNS).withColumn("start", start_time())
    return seats(g, keep=["Site", "start", "UTCDate", "Result"], with_points=with_points)


def activity_summary(s: DataFrame) -> DataFrame:
    return s.groupBy("username").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("color") == "White").alias("as_white"),
        F.count_if(F.col("points") == 1.0).alias("wins"),
        F.count_if(F.col("points") == 0.5).alias("draws"),
        F.count_if(F.col("points") == 0.0).alias("losses"),
        F.min("start").alias("first_game"),
        F.max("start").alias("last_game"),
    )


def top_players(s: DataFrame, n: int = TOP_PER_MONTH) -> DataFrame:
    per = s.groupBy(game_month("UTCDate").alias("month"), "username").agg(F.count(F.lit(1)).alias("games"))
    order = Window.partitionBy("month").orderBy(F.col("games").desc(), F.col("username").asc())
    return (
        per.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("month", "rank", "username", "games")
    )


def monthly_rating(s: DataFrame) -> DataFrame:
    rated = F.col("elo").isNotNull()
    last = F.max(F.when(rated, F.struct("start", "Site", "elo")))
    return s.groupBy("username", game_month("UTCDate").alias("month")).agg(
        F.count(F.lit(1)).alias("games"),
        F.min("elo").alias("min_rating"),
        F.max("elo").alias("max_rating"),
        last["elo"].alias("closing_rating"),
    )


def peak_rating(s: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("elo")).alias("neg"), "start", "Site"))
    return (
        s.filter(F.col("elo").isNotNull())
        .groupBy("username")
        .agg(best.alias("_b"))
        .select(
            "username",
            (-F.col("_b.neg")).cast("int").alias("peak"),
            F.col("_b.start").alias("peak_at"),
            F.col("_b.Site").alias("peak_site"),
        )
    )


def _seat_order() -> list[Column]:
    return [F.col("start").asc(), F.col("Site").asc(), F.col("color").desc()]


def progress(s: DataFrame, players: DataFrame, n: int = PROGRESS_GAMES) -> DataFrame:
    counts = s.groupBy("username").agg(F.count(F.lit(1)).alias("_seats")).filter(F.col("_seats") >= n)
    order = Window.partitionBy("username").orderBy(*_seat_order())
    firsts = (
        s.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") <= n)
        .groupBy("username")
        .agg(
            F.max(F.when(F.col("_n") == 1, F.col("elo"))).alias("first_rating"),
            F.max(F.when(F.col("_n") == n, F.col("elo"))).alias("rating_20"),
        )
    )
    created = players.select("username", F.year(in_utc("created_at")).alias("created_year"))
    return (
        firsts.join(counts, "username")
        .join(created, "username", "left")
        .select(
            "username",
            "created_year",
            "first_rating",
            "rating_20",
            (F.col("rating_20") - F.col("first_rating")).alias("gain"),
        )
    )


def win_streaks(s: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per account.

    Each (account, day) chunk is scanned in order to get its length, leading
    wins, trailing wins and longest inner run; the chunk summaries (one per
    day played) are then folded in day order per account.
    """
    won = F.col("points") == F.lit(1.0)
    x = s.select("username", "UTCDate", "start", "Site", "color", F.coalesce(won, F.lit(False)).alias("win"))
    chunk = Window.partitionBy("username", "UTCDate").orderBy(*_seat_order())
    runs = (
        x.withColumn("_i", F.row_number().over(chunk))
        .withColumn("_breaks", F.sum(F.when(F.col("win"), 0).otherwise(1)).over(chunk.rowsBetween(Window.unboundedPreceding, 0)))
    )
    inner = runs.groupBy("username", "UTCDate", "_breaks").agg(F.count_if("win").alias("_run"))
    best = inner.groupBy("username", "UTCDate").agg(F.max("_run").alias("best"))
    edges = runs.groupBy("username", "UTCDate").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~F.col("win"), F.col("_i"))).alias("_first_loss"),
        F.max(F.when(~F.col("win"), F.col("_i"))).alias("_last_loss"),
    )
    chunks = edges.join(best, ["username", "UTCDate"]).select(
        "username",
        F.struct(
            F.col("UTCDate").alias("day"),
            F.col("n").cast("long").alias("n"),
            F.coalesce(F.col("_first_loss") - 1, F.col("n")).cast("long").alias("prefix"),
            F.coalesce(F.col("n") - F.col("_last_loss"), F.col("n")).cast("long").alias("suffix"),
            F.col("best").cast("long").alias("best"),
        ).alias("c"),
    )
    per_user = chunks.groupBy("username").agg(F.array_sort(F.collect_list("c")).alias("cs"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("prefix"),
                    F.lit(0).cast("long").alias("suffix"), F.lit(0).cast("long").alias("best"))

    def merge(acc, c):
        return F.struct(
            (acc["n"] + c["n"]).alias("n"),
            F.when(acc["prefix"] == acc["n"], acc["n"] + c["prefix"]).otherwise(acc["prefix"]).alias("prefix"),
            F.when(c["suffix"] == c["n"], c["n"] + acc["suffix"]).otherwise(c["suffix"]).alias("suffix"),
            F.greatest(acc["best"], c["best"], acc["suffix"] + c["prefix"]).alias("best"),
        )

    total = F.aggregate("cs", zero, merge)
    return per_user.select("username", total["n"].alias("games"), total["best"].cast("int").alias("longest"))


def pair_counts(games: DataFrame) -> DataFrame:
    g = latest_games(games, ["White", "Black", "Result"]).filter(F.col("White") != F.col("Black"))
    a_is_white = F.col("White") < F.col("Black")
    wp = white_points("Result")
    a_pts = F.when(a_is_white, wp).otherwise(F.lit(1.0) - wp)
    b_pts = F.when(a_is_white, F.lit(1.0) - wp).otherwise(wp)
    return g.groupBy(F.least("White", "Black").alias("a"), F.greatest("White", "Black").alias("b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum(a_pts), F.lit(0.0)).alias("a_points"),
        F.coalesce(F.sum(b_pts), F.lit(0.0)).alias("b_points"),
    )


def country_summary(s: DataFrame, players: DataFrame) -> DataFrame:
    per_user = s.groupBy("username").agg(
        F.count(F.lit(1)).alias("seats"), F.sum("elo").alias("_elo_sum"), F.count("elo").alias("_elo_n")
    )
    joined = per_user.join(players.select("username", "country"), "username")
    return joined.groupBy("country").agg(
        F.sum("seats").alias("seats"),
        F.count(F.lit(1)).alias("players"),
        (F.sum("_elo_sum") / F.sum("_elo_n")).alias("mean_elo"),
    )


# Job functions --------------------------------------------------------------


def player_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: games, results, colour balance, first and last game."""
    return activity_summary(player_seats(read_games(spark, tables_dir)))


def top_players_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active accounts of each month."""
    return top_players(player_seats(read_games(spark, tables_dir), with_points=False))


def player_monthly_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month: games, lowest, highest and closing rating."""
    return monthly_rating(player_seats(read_games(spark, tables_dir), with_points=False))


def player_peak_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's highest rating and when it was first reached."""
    return peak_rating(player_seats(read_games(spark, tables_dir), with_points=False))


def new_player_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating gain over the first twenty games of accounts with at least twenty."""
    return progress(player_seats(read_games(spark, tables_dir), with_points=False),
                    read_table(spark, tables_dir, "players"))


def longest_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's longest run of consecutive wins."""
    return win_streaks(player_seats(read_games(spark, tables_dir)))


def opponent_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of accounts met and how the points split."""
    return pair_counts(read_games(spark, tables_dir))


def games_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats, active accounts and mean rating per account country."""
    return country_summary(player_seats(read_games(spark, tables_dir), with_points=False),
                           read_table(spark, tables_dir, "players"))


# Reference SQL (portable dialect) ------------------------------------------

_SEATS_SQL = f"""WITH {_sql.LATEST_GAMES.strip()},
g AS (SELECT *, try_strptime(UTCDate || ' ' || UTCTime, '%Y.%m.%d %H:%M:%S') AS start,
             CASE Result WHEN '1-0' THEN 1.0 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0.0 END AS wp FROM latest),
s AS (SELECT Site, start, UTCDate, 'White' AS color, White AS username, WhiteElo AS elo, wp AS points FROM g
      UNION ALL SELECT Site, start, UTCDate, 'Black', Black, BlackElo, 1.0 - wp FROM g)"""

PLAYER_ACTIVITY_SUMMARY_SQL = f"""{_SEATS_SQL}
SELECT username, count(*) AS games, count(*) FILTER (WHERE color = 'White') AS as_white,
       count(*) FILTER (WHERE points = 1) AS wins, count(*) FILTER (WHERE points = 0.5) AS draws,
       count(*) FILTER (WHERE points = 0) AS losses, min(start) AS first_game, max(start) AS last_game
FROM s GROUP BY username"""

TOP_PLAYERS_PER_MONTH_SQL = f"""{_SEATS_SQL},
c AS (SELECT replace(substr(UTCDate, 1, 7), '.', '-') AS month, username, count(*) AS games FROM s GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY games DESC, username) AS INTEGER) AS rank, username, games
FROM c QUALIFY rank <= 10"""

PLAYER_MONTHLY_RATING_SQL = f"""{_SEATS_SQL}
SELECT username, replace(substr(UTCDate, 1, 7), '.', '-') AS month, count(*) AS games,
       min(elo) AS min_rating, max(elo) AS max_rating,
       arg_max(elo, (start, Site)) FILTER (WHERE elo IS NOT NULL) AS closing_rating
FROM s GROUP BY ALL"""

PLAYER_PEAK_RATING_SQL = f"""{_SEATS_SQL}
SELECT username, elo AS peak, start AS peak_at, Site AS peak_site FROM s WHERE elo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY username ORDER BY elo DESC, start, Site) = 1"""

NEW_PLAYER_PROGRESS_SQL = f"""{_SEATS_SQL},
o AS (SELECT username, elo, row_number() OVER (PARTITION BY username ORDER BY start, Site, color DESC) AS n,
             count(*) OVER (PARTITION BY username) AS total FROM s)
SELECT o.username, CAST(year(p.created_at AT TIME ZONE 'UTC') AS INTEGER) AS created_year,
       max(elo) FILTER (WHERE n = 1) AS first_rating, max(elo) FILTER (WHERE n = 20) AS rating_20,
       max(elo) FILTER (WHERE n = 20) - max(elo) FILTER (WHERE n = 1) AS gain
FROM o LEFT JOIN players p ON p.username = o.username WHERE total >= 20 GROUP BY o.username, p.created_at"""

LONGEST_WIN_STREAKS_SQL = f"""{_SEATS_SQL},
o AS (SELECT username, coalesce(points = 1, false) AS win,
             sum(CASE WHEN coalesce(points = 1, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY username ORDER BY start, Site, color DESC ROWS UNBOUNDED PRECEDING) AS grp FROM s),
r AS (SELECT username, grp, count(*) FILTER (WHERE win) AS run FROM o GROUP BY ALL)
SELECT username, (SELECT count(*) FROM s s2 WHERE s2.username = r.username) AS games, CAST(max(run) AS INTEGER) AS longest
FROM r GROUP BY username"""

OPPONENT_PAIR_COUNTS_SQL = f"""WITH {_sql.LATEST_GAMES.strip()},
g AS (SELECT least(White, Black) AS a, greatest(White, Black) AS b, White < Black AS aw,
             CASE Result WHEN '1-0' THEN 1.0 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0.0 END AS wp
      FROM latest WHERE White <> Black)
SELECT a, b, count(*) AS games, coalesce(sum(CASE WHEN aw THEN wp ELSE 1.0 - wp END), 0.0) AS a_points,
       coalesce(sum(CASE WHEN aw THEN 1.0 - wp ELSE wp END), 0.0) AS b_points
FROM g GROUP BY ALL"""

GAMES_BY_COUNTRY_SQL = f"""{_SEATS_SQL}
SELECT p.country, count(*) AS seats, count(DISTINCT s.username) AS players, avg(s.elo) AS mean_elo
FROM s JOIN players p ON p.username = s.username GROUP BY p.country"""
