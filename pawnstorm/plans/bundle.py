"""Producing the yearly report set in one run, and merging quarterly reports.

``yearly_reports`` writes, for each requested year, the blunder report, the
speed-share report, the thinking-time accuracy report and the stage accuracy
report as CSV partitions ``<output>/<report>/year=<year>/``.  The games are
scanned three times instead of four: the two accuracy reports come from one
aggregation of the ply table into cells (year, level, time bin, stage) that
is cached and rolled up twice.  Each report is written with dynamic partition
overwrite, so rerunning the same years replaces the same folders and a failed
job leaves no partial year behind.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.functions.dates import dump_year
from pawnstorm.functions.ratings import LEVEL_LABELS, rating_level
from pawnstorm.operators.plies import eval_plies
from pawnstorm.plans.accuracy import accuracy_cells, merge_reports
from pawnstorm.plans.blunders import blunder_rates
from pawnstorm.plans.speed_share import speed_share
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import read_games, read_table
from pawnstorm.sources.reports import read_report, write_report
from pawnstorm.sources.tables import overwrite_partitions, path_exists

REPORTS = ["blunder_rates_by_year", "speed_share_by_rating", "accuracy_by_think_time", "accuracy_by_phase"]

# Row order inside each written year file.
REPORT_ORDER = {
    "blunder_rates_by_year": ["Date", "PlayerElo", "TimeControlLevel"],
    "speed_share_by_rating": ["RatingLevel", "TimeCategory"],
    "accuracy_by_think_time": ["elo_band", "time_bin"],
    "accuracy_by_phase": ["elo_band", "time_bin", "game_stage"],
}

QUARTERLY_SCHEMA = T.StructType(
    [
        T.StructField("elo_band", T.StringType()),
        T.StructField("time_bin", T.LongType()),
        T.StructField("avg_accuracy", T.DoubleType()),
        T.StructField("n_moves", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)


def _relabel(level_col: str, labels: str) -> F.Column:
    order = LEVEL_LABELS["title"]
    target = LEVEL_LABELS[labels]
    expr = F.when(F.col(level_col) == order[0], F.lit(target[0]))
    expr = expr.when(F.col(level_col) == order[1], F.lit(target[1]))
    return expr.otherwise(F.lit(target[2]))


def yearly_report_frames(games: DataFrame) -> dict[str, DataFrame]:
    """The four yearly reports, each with an integer ``year`` column."""
    blunders = blunder_rates(games).withColumn("year", F.col("Date").cast("int"))
    share = speed_share(games, by=("year",))
    plies = eval_plies(games, phases=True)
    cells = accuracy_cells(
        plies, [dump_year("dump_month").alias("year"), rating_level("player_elo").alias("_level"), "time_bin", "game_stage"]
    ).cache()
    mean = F.when(F.col("acc_n") > 0, F.col("acc_sum") / F.col("acc_n"))
    think = (
        cells.groupBy("year", "_level", "time_bin")
        .agg(F.sum("acc_sum").alias("acc_sum"), F.sum("acc_n").alias("acc_n"), F.sum("n_moves").alias("n_moves"))
        .select("year", _relabel("_level", "range").alias("elo_band"), "time_bin", mean.alias("avg_accuracy"), "n_moves")
        .orderBy("year", "elo_band", "time_bin")
    )
    phase = cells.select(
        "year",
        _relabel("_level", "lower").alias("elo_band"),
        "time_bin",
        "game_stage",
        mean.alias("avg_accuracy"),
        "n_moves",
        F.col("n_moves").alias("total_games"),
    ).orderBy("year", "elo_band", "time_bin", "game_stage")
    return {
        "blunder_rates_by_year": blunders,
        "speed_share_by_rating": share,
        "accuracy_by_think_time": think,
        "accuracy_by_phase": phase,
    }


def yearly_reports(
    spark: SparkSession, tables_dir: str, output_dir: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Write the four reports per year below ``output_dir``; returns ``report, year, rows``."""
    if years:
        wanted = sorted({int(y) for y in years})
    else:
        wanted = sorted(r.year for r in read_table(spark, tables_dir, "dump_months").select("year").distinct().collect())
    games = read_games(spark, tables_dir, years=wanted)
    frames = yearly_report_frames(games)
    for name, df in frames.items():
        one_file_per_year = df.repartition("year").sortWithinPartitions(*REPORT_ORDER[name])
        overwrite_partitions(one_file_per_year, f"{output_dir}/{name}", "year", fmt="csv")
    year_rows = spark.createDataFrame([(y,) for y in wanted], "year int")
    counts = []
    for name in REPORTS:
        path = f"{output_dir}/{name}"
        written = (
            spark.read.option("header", True).csv(path).groupBy(F.col("year").cast("int").alias("year")).count()
            if path_exists(spark, path)
            else spark.createDataFrame([], "year int, count long")
        )
        counts.append(
            year_rows.join(written, "year", "left").select(
                F.lit(name).alias("report"), "year", F.coalesce("count", F.lit(0)).cast("long").alias("rows")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.orderBy("report", "year")


def yearly_report_bundle(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every year's four reports to a fresh folder (or ``output_dir``) and list what was written."""
    return yearly_reports(spark, tables_dir, output_dir or scratch_path(spark, "reports"))


def merge_quarterly_files(spark: SparkSession, reports_path: str) -> DataFrame:
    """Read quarterly report CSVs (partitioned by year and quarter) and merge them into yearly ones."""
    quarterly = read_report(spark, reports_path, QUARTERLY_SCHEMA)
    return merge_reports(quarterly, ("year", "elo_band", "time_bin"))


def merge_quarterly_reports(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the quarterly accuracy reports as files, read them back and merge them per year."""
    from pawnstorm.plans.accuracy import accuracy_by_time

    base = work_dir or scratch_path(spark, "quarterly")
    quarterly = accuracy_by_time(read_games(spark, tables_dir), "quarter")
    write_report(quarterly, f"{base}/quarterly", partition_by=["year", "quarter"])
    merged = merge_quarterly_files(spark, f"{base}/quarterly")
    write_report(merged, f"{base}/merged", single_file=True)
    return read_report(
        spark, f"{base}/merged", "year int, elo_band string, time_bin bigint, avg_accuracy double, n_moves bigint"
    )
