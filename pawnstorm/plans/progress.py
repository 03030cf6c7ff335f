"""How players develop: changes of level from year to year, moves until the first blunder, and what thinking is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.dates import game_year
from pawnstorm.functions.ratings import rating_level
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.operators.plies import eval_plies, latest_eval_games
from pawnstorm.operators.seats import seats
from pawnstorm.plans.accuracy import thinking_plies
from pawnstorm.sources.dumps import read_games


def level_transitions(games: DataFrame) -> DataFrame:
    """Where the accounts of each year and level are a year later, as counts and shares.

    A level comes from the account's latest rated seat of the year.  Accounts
    without a seat in the next year are ``inactive``.
    """
    played = latest_games(games, ["White", "Black", "WhiteElo", "BlackElo", "UTCDate", "UTCTime"])
    rows = seats(played, keep=["Site", "UTCDate", "UTCTime"]).filter("elo IS NOT NULL").withColumn("year", game_year())
    levels = rows.groupBy("username", "year").agg(F.max(F.struct("UTCDate", "UTCTime", "Site", "elo")).alias("last"))
    levels = levels.select("username", "year", rating_level("last.elo").alias("level"))
    # A row per account and year: few for any account, however much it plays.
    in_turn = Window.partitionBy("username").orderBy("year")
    follows = F.lead("year").over(in_turn) == F.col("year") + 1
    moved = levels.withColumn("next_level", F.when(follows, F.lead("level").over(in_turn)).otherwise(F.lit("inactive")))
    counts = moved.groupBy("year", "level", "next_level").agg(F.count("*").alias("accounts"))
    # One short row per year and levels from here on.
    last_year = F.max("year").over(Window.partitionBy(F.lit(0)))
    share = F.col("accounts") / F.sum("accounts").over(Window.partitionBy("year", "level")) * 100.0
    result = counts.withColumns({"share": share, "last_year": last_year})
    return result.filter("year < last_year").select("year", "level", "next_level", "accounts", "share")


def survival_until_blunder(games: DataFrame) -> DataFrame:
    """Share of sides still without a blunder after each of their moves, per rating level.

    A side that ends without a blunder counts as long as it lasts
    (Kaplan-Meier).  Only moves with an eval count, since only they are marked.
    """
    pieces = latest_eval_games(games).select("WhiteElo", "BlackElo", F.posexplode(mt.pieces("Moves")).alias("at", "piece"), "game_id")
    white = F.col("at") % 2 == 0
    marked = pieces.filter(F.col("piece").contains("%eval")).select(
        "game_id", white.alias("white"), F.when(white, F.col("WhiteElo")).otherwise(F.col("BlackElo")).alias("elo"),
        F.struct("at", F.col("piece").contains("??").alias("blunder")).alias("ply"),
    )
    sides = marked.filter("elo IS NOT NULL").groupBy("game_id", "white", "elo").agg(F.array_sort(F.collect_list("ply")).alias("plies"))
    first = F.array_position(F.transform("plies", lambda p: p["blunder"]), F.lit(True))
    ends = sides.select(
        rating_level("elo", "lower").alias("level"),
        F.when(first > 0, first).otherwise(F.size("plies")).cast("int").alias("n"),
        (first > 0).alias("blundered"),
    )
    # From here on there is one row per level and number of moves.
    counts = ends.groupBy("level", "n").agg(F.count("*").alias("left"), F.count_if("blundered").alias("blunders"))
    longest = counts.groupBy("level").agg(F.max("n").alias("longest"))
    steps = longest.select("level", F.explode(F.sequence(F.lit(1), "longest")).alias("n")).join(counts, ["level", "n"], "left")
    steps = steps.fillna(0, ["left", "blunders"])
    in_turn = Window.partitionBy("level").orderBy("n")
    at_risk = F.sum("left").over(in_turn.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = steps.withColumn("at_risk", at_risk)
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A product as a sum of logarithms; once nobody is left without a blunder, it stays zero.
    stays = F.col("at_risk") - F.col("blunders")
    logs = F.sum(F.when(stays > 0, F.log(stays / F.col("at_risk")))).over(so_far)
    survival = F.when(F.min(stays).over(so_far) == 0, 0.0).otherwise(F.exp(logs))
    return steps.select("level", "n", "at_risk", "blunders", survival.alias("survival"))


def thinking_slopes(plies: DataFrame) -> DataFrame:
    """Accuracy points per second of thinking, over all plies of a level and within sides.

    ``plies`` has ``game_id, player, elo_band, time_spent, accuracy``.  Sums of
    squares and products add up, so sides are aggregated once and levels from
    them.  Values are centred on each side before they are multiplied.
    """
    x, y = F.col("time_spent").cast("double"), F.col("accuracy")
    sides = plies.filter("accuracy IS NOT NULL AND time_spent IS NOT NULL").groupBy("elo_band", "game_id", "player").agg(
        F.count("*").alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        (F.covar_pop(x, y) * F.count("*")).alias("xy"), (F.var_pop(x) * F.count("*")).alias("xx"),
        (F.min(x) < F.max(x)).alias("varies"),
    )
    n = F.col("n")
    between = sides.groupBy("elo_band").agg(
        F.sum("n").alias("plies"), F.count("*").alias("sides"), F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.max("varies").alias("varies"),
        F.sum(n * F.col("x")).alias("sx"), F.sum(n * F.col("y")).alias("sy"),
        F.sum(n * F.col("x") * F.col("y")).alias("sxy"), F.sum(n * F.col("x") * F.col("x")).alias("sxx"),
        (F.min("x") < F.max("x")).alias("differ"),
    )
    all_xy = F.col("xy") + F.col("sxy") - F.col("sx") * F.col("sy") / F.col("plies")
    all_xx = F.col("xx") + F.col("sxx") - F.col("sx") * F.col("sx") / F.col("plies")
    return between.select(
        "elo_band", "plies", "sides",
        F.when(F.col("varies") | F.col("differ"), all_xy / all_xx).alias("pooled_slope"),
        F.when(F.col("varies"), F.col("xy") / F.col("xx")).alias("within_slope"),
    )


def level_transitions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risen, fallen, unchanged or gone: each year's levels a year later."""
    return level_transitions(read_games(spark, tables_dir))


def blunder_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long sides last before their first blunder, per level."""
    return survival_until_blunder(read_games(spark, tables_dir))


def think_time_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether longer thinking goes with better moves, across all plies and within a player's game."""
    plies = thinking_plies(eval_plies(read_games(spark, tables_dir), perspective="mover"))
    return thinking_slopes(plies.withColumn("elo_band", rating_level("player_elo", "range")))
