"""Move accuracy by thinking time, rating and game stage.

All reports start from the ply table of games with evals
(:func:`pawnstorm.operators.plies.eval_plies`).  Plies are kept when the
mover's thinking time is 0 to 60 seconds and the mover is rated; the filter
comes after the per-game windows, so dropped plies still serve as the previous
ply of others.  ``n_moves`` counts plies in a cell, including those whose
accuracy is NULL (mate scores), while the mean skips NULLs.

Reports that are read together (levels and 200-point bands, thinking time and
stages) are derived from one aggregation into *cells* holding the sum and
count of accuracy, so the plies are produced and aggregated once and every
coarser report is an exact roll-up of the cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.dates import dump_quarter, dump_year
from pawnstorm.functions.ratings import rating_band, rating_level
from pawnstorm.operators.plies import PLY_METRIC_COLUMNS, eval_plies
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import read_games
from pawnstorm.sources.reports import deliver_report, export_plies, read_report, write_report

MIN_THINK_SECONDS = 0
MAX_THINK_SECONDS = 60
FINE_BAND_WIDTH = 200
# Bands drawn as separate series in the accuracy charts.
CHART_BANDS = (800, 1000, 1400, 1800, 2200)
# Chart labels of the three levels, keyed by the report's range labels.
CHART_LEVEL_NAMES = {"<1400": "Beginner", "1400–1999": "Intermediate", "2000+": "Expert"}


def thinking_plies(plies: DataFrame) -> DataFrame:
    """Plies with 0 to 60 seconds of thinking time and a rated mover, with ``time_bin``."""
    return plies.filter(
        F.col("time_spent").between(MIN_THINK_SECONDS, MAX_THINK_SECONDS) & F.col("player_elo").isNotNull()
    ).withColumn("time_bin", F.col("time_spent").cast("long"))


def _mean(sum_col: str = "acc_sum", n_col: str = "acc_n") -> Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def accuracy_cells(plies: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum and count of non-NULL accuracy plus the ply count per cell of ``keys``."""
    return thinking_plies(plies).groupBy(*keys).agg(
        F.sum("accuracy").alias("acc_sum"),
        F.count("accuracy").alias("acc_n"),
        F.count(F.lit(1)).alias("n_moves"),
    )


def rollup(cells: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate cells to coarser ``keys``; means stay exact."""
    return cells.groupBy(*keys).agg(
        F.sum("acc_sum").alias("acc_sum"), F.sum("acc_n").alias("acc_n"), F.sum("n_moves").alias("n_moves")
    )


def finish(cells: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    return cells.select(*keys, _mean().alias("avg_accuracy"), "n_moves", *extra).orderBy(*keys)


def level_of_band(band: str = "elo_band", labels: str = "range") -> Column:
    """Level of a 200-point band; band edges align with the level bounds."""
    return rating_level(F.col(band), labels)


def accuracy_by_time(
    games: DataFrame,
    period: str = "year",
    perspective: str = "white",
    add_increment: bool = False,
) -> DataFrame:
    """Mean accuracy by period, level (``<1400``, ``1400–1999``, ``2000+``) and time bin.

    ``period`` is ``year``, ``quarter`` (year and quarter) or ``month``.
    """
    plies = eval_plies(games, perspective=perspective, add_increment=add_increment)
    keys = _period_columns(period)
    cells = accuracy_cells(plies, [*keys, rating_level("player_elo", "range").alias("elo_band"), "time_bin"])
    return finish(cells, [*_period_names(period), "elo_band", "time_bin"])


def _period_columns(period: str) -> list[Column]:
    if period == "year":
        return [dump_year("dump_month").alias("year")]
    if period == "quarter":
        return [dump_year("dump_month").alias("year"), dump_quarter("dump_month").alias("quarter")]
    if period == "month":
        return [F.col("dump_month")]
    raise ValueError(f"unknown period {period!r}")


def _period_names(period: str) -> list[str]:
    return {"year": ["year"], "quarter": ["year", "quarter"], "month": ["dump_month"]}[period]


def accuracy_by_fine_bands_frame(games: DataFrame, width: int = FINE_BAND_WIDTH) -> DataFrame:
    """Mean accuracy by dump month, ``width``-point band and time bin."""
    plies = eval_plies(games)
    cells = accuracy_cells(plies, ["dump_month", rating_band("player_elo", width).alias("elo_band"), "time_bin"])
    return finish(cells, ["dump_month", "elo_band", "time_bin"])


def accuracy_by_stage(games: DataFrame, distinct_games: bool = False) -> DataFrame:
    """Mean accuracy by dump year, level (lower-case labels), time bin and game stage.

    ``total_games`` repeats ``n_moves`` as the published report does, or
    counts distinct games with ``distinct_games``.
    """
    plies = thinking_plies(eval_plies(games, phases=True))
    keys = [dump_year("dump_month").alias("year"), rating_level("player_elo", "lower").alias("elo_band"),
            "time_bin", "game_stage"]
    total = F.count_distinct("game_id") if distinct_games else F.count(F.lit(1))
    return (
        plies.groupBy(*keys)
        .agg(F.avg("accuracy").alias("avg_accuracy"), F.count(F.lit(1)).alias("n_moves"), total.alias("total_games"))
        .orderBy("year", "elo_band", "time_bin", "game_stage")
    )


def fine_and_level_cells(games: DataFrame) -> DataFrame:
    """Cells by dump month, 200-point band and time bin, the base of the level roll-ups."""
    plies = eval_plies(games)
    return accuracy_cells(plies, ["dump_month", rating_band("player_elo").alias("elo_band"), "time_bin"])


def rollup_to_levels(cells: DataFrame) -> DataFrame:
    """Band report rolled up to levels: weighted mean of band means against exact mean."""
    banded = cells.withColumn("avg_accuracy", _mean()).withColumn("level", level_of_band())
    return (
        banded.groupBy("dump_month", "level", "time_bin")
        .agg(
            F.sum("n_moves").alias("n_moves"),
            F.sum(F.when(F.col("avg_accuracy").isNotNull(), F.col("avg_accuracy") * F.col("n_moves"))).alias("_wsum"),
            F.sum(F.when(F.col("avg_accuracy").isNotNull(), F.col("n_moves"))).alias("_wn"),
            F.sum("acc_sum").alias("acc_sum"),
            F.sum("acc_n").alias("acc_n"),
        )
        .select(
            "dump_month",
            "level",
            "time_bin",
            "n_moves",
            F.when(F.col("_wn") > 0, F.col("_wsum") / F.col("_wn")).alias("weighted_avg"),
            _mean().alias("exact_avg"),
        )
        .orderBy("dump_month", "level", "time_bin")
    )


def accuracy_curves_frame(cells: DataFrame, bands: Sequence[int] = CHART_BANDS) -> DataFrame:
    """Chart series: chosen bands per dump month and the three levels per year."""
    band_rows = cells.filter(F.col("elo_band").isin(list(bands))).select(
        F.col("dump_month").alias("period"),
        F.format_string("Elo %d-%d", F.col("elo_band"), F.col("elo_band") + FINE_BAND_WIDTH - 1).alias("series"),
        "time_bin",
        "acc_sum",
        "acc_n",
    )
    levels = rollup(
        cells.withColumn("year", F.substring("dump_month", 1, 4)).withColumn("level", level_of_band("elo_band", "title")),
        ["year", "level", "time_bin"],
    ).select(F.col("year").alias("period"), F.col("level").alias("series"), "time_bin", "acc_sum", "acc_n")
    return (
        band_rows.unionByName(levels)
        .select("period", "series", "time_bin", _mean().alias("avg_accuracy"))
        .orderBy("period", "series", "time_bin")
    )


def merge_reports(reports: DataFrame, keys: Sequence[str] = ("year", "elo_band", "time_bin")) -> DataFrame:
    """Combine reports over sub-periods with ply counts as weights.

    ``n_moves`` adds up exactly; the mean is weighted over the parts with a
    non-NULL mean, which equals the exact mean when no ply has NULL accuracy.
    """
    has = F.col("avg_accuracy").isNotNull()
    return (
        reports.groupBy(*keys)
        .agg(
            F.sum(F.when(has, F.col("avg_accuracy") * F.col("n_moves"))).alias("_wsum"),
            F.sum(F.when(has, F.col("n_moves"))).alias("_wn"),
            F.sum("n_moves").cast("long").alias("n_moves"),
        )
        .select(*keys, F.when(F.col("_wn") > 0, F.col("_wsum") / F.col("_wn")).alias("avg_accuracy"), "n_moves")
        .orderBy(*keys)
    )


# Job functions --------------------------------------------------------------


def ply_metrics(
    spark: SparkSession, tables_dir: str, output: str | None = None, n_files: int | None = None
) -> DataFrame:
    """Export one row per ply of every game with evals: mover, eval, win chance, accuracy, thinking time.

    The table goes to ``output`` (a fresh folder by default) in ``n_files``
    Parquet files, and is read back.
    """
    path = output or scratch_path(spark, "plies")
    export_plies(eval_plies(read_games(spark, tables_dir)).select(*PLY_METRIC_COLUMNS), path, n_files=n_files)
    return spark.read.parquet(path)


def ply_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ply table with each ply's game stage and the dump year."""
    plies = eval_plies(read_games(spark, tables_dir), phases=True)
    return plies.select(*PLY_METRIC_COLUMNS, "game_stage", dump_year("dump_month").alias("year"))


def accuracy_by_think_time(
    spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None, output: str | None = None
) -> DataFrame:
    """Mean move accuracy by dump year, level and thinking time.

    Written as one CSV file per year below ``output`` (a fresh folder by default) and read back.
    """
    report = accuracy_by_time(read_games(spark, tables_dir, years=years), "year")
    keys = ["year", "elo_band", "time_bin"]
    return deliver_report(report, output or scratch_path(spark, "accuracy-by-time"), keys, one_file_per="year")


def accuracy_by_think_time_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thinking-time accuracy report per dump quarter."""
    return accuracy_by_time(read_games(spark, tables_dir), "quarter")


def accuracy_by_fine_bands(
    spark: SparkSession, tables_dir: str, months: Iterable[str] | None = None, output: str | None = None
) -> DataFrame:
    """Mean move accuracy by dump month, 200-point band and thinking time.

    Written as one CSV file per month below ``output`` (a fresh folder by
    default), sorted by band and time, and read back.
    """
    path = output or scratch_path(spark, "accuracy-by-bands")
    keys = ["dump_month", "elo_band", "time_bin"]
    report = accuracy_by_fine_bands_frame(read_games(spark, tables_dir, months=months))
    write_report(report.repartition("dump_month").sortWithinPartitions(*keys), path, partition_by=["dump_month"])
    written = read_report(spark, path, "dump_month string, elo_band int, time_bin bigint, avg_accuracy double, n_moves bigint")
    return written.select(*keys, "avg_accuracy", "n_moves").orderBy(*keys)


def accuracy_by_phase(
    spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None, output: str | None = None
) -> DataFrame:
    """Mean move accuracy by dump year, level, thinking time and game stage.

    Written as sorted CSV files to ``output`` (a fresh folder by default) and read back.
    """
    report = accuracy_by_stage(read_games(spark, tables_dir, years=years))
    keys = ["year", "elo_band", "time_bin", "game_stage"]
    return deliver_report(report, output or scratch_path(spark, "accuracy-by-stage"), keys)


def accuracy_by_phase_distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage accuracy report counting distinct games per cell."""
    return accuracy_by_stage(read_games(spark, tables_dir), distinct_games=True)


def accuracy_mover_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinking-time accuracy with Black's plies scored from Black's side."""
    return accuracy_by_time(read_games(spark, tables_dir), "year", perspective="mover")


def accuracy_with_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinking-time accuracy where thinking time adds back the increment."""
    return accuracy_by_time(read_games(spark, tables_dir), "year", add_increment=True)


def accuracy_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart-ready accuracy series for chosen bands and the three levels."""
    return accuracy_curves_frame(fine_and_level_cells(read_games(spark, tables_dir)))


def rollup_fine_bands_to_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band report rolled up to levels, weighted means beside exact means."""
    return rollup_to_levels(fine_and_level_cells(read_games(spark, tables_dir)))


# Reference SQL (portable dialect) ------------------------------------------

_PLY_COLUMNS_SQL = (
    "game_id, CAST(move_index AS INTEGER) AS move_index, player, player_elo, centipawns, "
    "win_percent_before, win_percent, accuracy, time_spent, TimeControl"
)

PLY_METRICS_SQL = f"WITH {_sql.eval_plies().strip()}\nSELECT {_PLY_COLUMNS_SQL} FROM plies"

PLY_PHASES_SQL = f"""WITH {_sql.eval_plies(phases=True).strip()}
SELECT {_PLY_COLUMNS_SQL},
       CASE WHEN king_moves >= 2 THEN 'end' WHEN captures >= 5 THEN 'middle' ELSE 'beginning' END AS game_stage,
       CAST(substr(dump_month, 1, 4) AS INTEGER) AS year
FROM plies"""

_THINKING = "time_spent BETWEEN 0 AND 60 AND player_elo IS NOT NULL"


def _think_time_sql(perspective: str = "white", add_increment: bool = False) -> str:
    return f"""WITH {_sql.eval_plies(perspective, add_increment).strip()}
SELECT CAST(substr(dump_month, 1, 4) AS INTEGER) AS year, {_sql.level('player_elo', '<1400', '1400–1999', '2000+')} AS elo_band,
       CAST(time_spent AS BIGINT) AS time_bin, avg(accuracy) AS avg_accuracy, count(*) AS n_moves
FROM plies WHERE {_THINKING}
GROUP BY ALL ORDER BY year, elo_band, time_bin"""


ACCURACY_BY_THINK_TIME_SQL = _think_time_sql()
ACCURACY_MOVER_VIEW_SQL = _think_time_sql(perspective="mover")
ACCURACY_WITH_INCREMENT_SQL = _think_time_sql(add_increment=True)

ACCURACY_BY_THINK_TIME_QUARTERLY_SQL = f"""WITH {_sql.eval_plies().strip()}
SELECT CAST(substr(dump_month, 1, 4) AS INTEGER) AS year, d.quarter,
       {_sql.level('player_elo', '<1400', '1400–1999', '2000+')} AS elo_band,
       CAST(time_spent AS BIGINT) AS time_bin, avg(accuracy) AS avg_accuracy, count(*) AS n_moves
FROM plies JOIN dump_months d ON d.month = plies.dump_month WHERE {_THINKING}
GROUP BY ALL ORDER BY year, quarter, elo_band, time_bin"""

ACCURACY_BY_FINE_BANDS_SQL = f"""WITH {_sql.eval_plies().strip()}
SELECT dump_month, CAST(floor(player_elo / 200) * 200 AS INTEGER) AS elo_band,
       CAST(time_spent AS BIGINT) AS time_bin, avg(accuracy) AS avg_accuracy, count(*) AS n_moves
FROM plies WHERE {_THINKING}
GROUP BY ALL ORDER BY dump_month, elo_band, time_bin"""


def _phase_sql(distinct_games: bool) -> str:
    total = "count(DISTINCT game_id)" if distinct_games else "count(*)"
    return f"""WITH {_sql.eval_plies(phases=True).strip()}
SELECT CAST(substr(dump_month, 1, 4) AS INTEGER) AS year,
       {_sql.level('player_elo', 'beginner', 'intermediate', 'expert')} AS elo_band,
       CAST(time_spent AS BIGINT) AS time_bin,
       CASE WHEN king_moves >= 2 THEN 'end' WHEN captures >= 5 THEN 'middle' ELSE 'beginning' END AS game_stage,
       avg(accuracy) AS avg_accuracy, count(*) AS n_moves, {total} AS total_games
FROM plies WHERE {_THINKING}
GROUP BY ALL ORDER BY year, elo_band, time_bin, game_stage"""


ACCURACY_BY_PHASE_SQL = _phase_sql(False)
ACCURACY_BY_PHASE_DISTINCT_GAMES_SQL = _phase_sql(True)

ROLLUP_FINE_BANDS_TO_LEVELS_SQL = f"""WITH {_sql.eval_plies().strip()},
kept AS (SELECT *, CAST(floor(player_elo / 200) * 200 AS INTEGER) AS band FROM plies WHERE {_THINKING}),
bands AS (
  SELECT dump_month, band, CAST(time_spent AS BIGINT) AS time_bin, avg(accuracy) AS a, count(*) AS n
  FROM kept GROUP BY ALL
),
weighted AS (
  SELECT dump_month, {_sql.level('band', '<1400', '1400–1999', '2000+')} AS level, time_bin, CAST(sum(n) AS BIGINT) AS n_moves,
         sum(a * n) FILTER (WHERE a IS NOT NULL) / sum(n) FILTER (WHERE a IS NOT NULL) AS weighted_avg
  FROM bands GROUP BY ALL
),
exact AS (
  SELECT dump_month, {_sql.level('player_elo', '<1400', '1400–1999', '2000+')} AS level, CAST(time_spent AS BIGINT) AS time_bin,
         avg(accuracy) AS exact_avg
  FROM kept GROUP BY ALL
)
SELECT w.dump_month, w.level, w.time_bin, w.n_moves, w.weighted_avg, e.exact_avg
FROM weighted w JOIN exact e USING (dump_month, level, time_bin)
ORDER BY dump_month, level, time_bin"""

ACCURACY_CURVES_SQL = f"""WITH {_sql.eval_plies().strip()},
kept AS (SELECT *, CAST(floor(player_elo / 200) * 200 AS INTEGER) AS band FROM plies WHERE {_THINKING})
SELECT dump_month AS period, 'Elo ' || band || '-' || (band + 199) AS series, CAST(time_spent AS BIGINT) AS time_bin,
       avg(accuracy) AS avg_accuracy
FROM kept WHERE band IN (800, 1000, 1400, 1800, 2200) GROUP BY ALL
UNION ALL
SELECT substr(dump_month, 1, 4) AS period, {_sql.level('player_elo')} AS series, CAST(time_spent AS BIGINT) AS time_bin,
       avg(accuracy) AS avg_accuracy
FROM kept GROUP BY ALL
ORDER BY period, series, time_bin"""
