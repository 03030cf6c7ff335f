"""Approximate and sampled reports for quick looks at very large inputs.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are mergeable aggregates, so they combine partially on the
map side and shuffle only sketches.  Sampling picks games by a hash of their
identity, so a republished game is either in or out with all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.dates import game_month, game_year
from pawnstorm.functions.ratings import game_level, rating_level
from pawnstorm.functions.timecontrol import speed
from pawnstorm.operators.dedupe import latest_copy, latest_games
from pawnstorm.operators.plies import clock_plies, eval_plies
from pawnstorm.plans.accuracy import thinking_plies
from pawnstorm.plans.blunders import REPORT_KEYS
from pawnstorm.sources.dumps import read_games

# Relative standard deviation asked of distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy parameter of quantile summaries: rank error is at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10000
# Openings reported per year: at least this share of the year's games, in percent.
TOP_OPENING_SHARE = 1.0


def distinct_players_per_month(games: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    g = latest_games(games, ["UTCDate", "White", "Black"]).select(
        game_month("UTCDate").alias("month"), F.posexplode(F.array("White", "Black")).alias("side", "username")
    )
    return g.groupBy("month").agg(
        F.approx_count_distinct("username", rsd).alias("players"), F.count_if(F.col("side") == 0).alias("games")
    )


def think_time_quantiles(plies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    kept = plies.filter((F.col("time_spent") >= 0) & F.col("player_elo").isNotNull())
    q = F.percentile_approx("time_spent", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy(speed("TimeControl").alias("speed"), rating_level("player_elo").alias("level"))
        .agg(F.count(F.lit(1)).alias("plies"), q.alias("_q"))
        .select("speed", "level", "plies", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def top_openings(games: DataFrame, min_share: float = TOP_OPENING_SHARE) -> DataFrame:
    """Openings with at least ``min_share`` percent of a year's games, with their counts.

    Opening names are few compared with games, so their counts are exact
    partial aggregates; the result meets any looser accuracy requirement.
    """
    g = latest_games(games, ["UTCDate", "Opening"])
    counts = g.groupBy(game_year("UTCDate").alias("year"), F.col("Opening").alias("opening")).agg(
        F.count(F.lit(1)).alias("games")
    )
    share = F.col("games") / F.sum("games").over(Window.partitionBy("year")) * F.lit(100.0)
    return counts.withColumn("_share", share).filter(F.col("_share") >= min_share).drop("_share")


def accuracy_quantiles(plies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    kept = thinking_plies(plies).filter(F.col("accuracy").isNotNull())
    q = F.percentile_approx("accuracy", [0.1, 0.5], accuracy)
    return (
        kept.groupBy(F.substring("dump_month", 1, 4).cast("int").alias("year"), rating_level("player_elo", "range").alias("elo_band"))
        .agg(F.count(F.lit(1)).alias("plies"), q.alias("_q"))
        .select("year", "elo_band", "plies", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"))
    )


def in_sample(fraction: float, key="Site", seed: int = 17) -> F.Column:
    """Deterministic Bernoulli choice of a game by hashing its key with ``seed``."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))


def sampled_blunder_report(games: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """The yearly blunder report from a hash sample of games, with scaled-up estimates.

    ``SampledGames`` and ``SampledBlunders`` are counts in the sample;
    ``AverageBlunders`` is the sample mean; ``EstimatedGames`` and
    ``EstimatedBlunders`` divide the sample counts by the fraction.  With
    ``fraction=1`` the counts equal the full report.
    """
    g = games.filter(in_sample(fraction, "Site", seed))
    facts = latest_copy(
        g.select(
            "Site",
            "dump_month",
            F.col("Moves").contains("eval").alias("has_eval"),
            mt.blunder_count("Moves").alias("blunders"),
            game_level("WhiteElo", "BlackElo").alias("PlayerElo"),
            speed("TimeControl", "blunder").alias("TimeControlLevel"),
        ),
        "Site",
    ).filter("has_eval")
    return (
        facts.withColumn("Date", F.substring("dump_month", 1, 4))
        .groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("SampledGames"), F.sum("blunders").cast("long").alias("SampledBlunders"))
        .select(
            *REPORT_KEYS,
            "SampledGames",
            "SampledBlunders",
            (F.col("SampledBlunders") / F.col("SampledGames")).alias("AverageBlunders"),
            (F.col("SampledGames") / F.lit(fraction)).alias("EstimatedGames"),
            (F.col("SampledBlunders") / F.lit(fraction)).alias("EstimatedBlunders"),
        )
        .orderBy(*REPORT_KEYS)
    )


# Job functions --------------------------------------------------------------


def approx_distinct_players_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts active each month, with exact game counts."""
    return distinct_players_per_month(read_games(spark, tables_dir))


def approx_think_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of thinking time per speed and level."""
    return think_time_quantiles(clock_plies(read_games(spark, tables_dir)))


def approx_top_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played opening names per year, with their counts."""
    return top_openings(read_games(spark, tables_dir))


def approx_accuracy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th percentile and median of move accuracy per year and level."""
    return accuracy_quantiles(eval_plies(read_games(spark, tables_dir)))


def sampled_blunder_rates(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """The yearly blunder report estimated from a hash sample of games."""
    return sampled_blunder_report(read_games(spark, tables_dir), fraction)
