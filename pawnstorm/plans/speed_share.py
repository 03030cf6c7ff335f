"""Which speeds each rating level plays: the time-control share report.

Every game counts (one copy per ``Site``, from its latest dump), with or
without moves, once per seat.  Speeds use the share scheme (480 seconds is
Rapid) and a NULL rating counts as Expert.

Plan: one scan of four small columns, the deduplication shuffle, a narrow
two-way explode into seats, a partial/final count, and the per-level totals
as a window over the (at most 15 rows per year) aggregate, which replaces the
second aggregation and join of a naive plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.functions.dates import dump_year
from pawnstorm.functions.ratings import rating_level
from pawnstorm.functions.timecontrol import speed
from pawnstorm.operators.dedupe import latest_games
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import read_games
from pawnstorm.sources.reports import deliver_report


def speed_share(games: DataFrame, by: Iterable[str] = ("year",)) -> DataFrame:
    """``[by...], RatingLevel, TimeCategory, count, total_count, percentage``."""
    by = list(by)
    g = latest_games(games, ["WhiteElo", "BlackElo", "TimeControl"]).select(
        dump_year("dump_month").alias("year"),
        "dump_month",
        speed("TimeControl", "share").alias("TimeCategory"),
        F.explode(F.array("WhiteElo", "BlackElo")).alias("Elo"),
    )
    counts = (
        g.withColumn("RatingLevel", rating_level("Elo"))
        .groupBy(*by, "RatingLevel", "TimeCategory")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    level = Window.partitionBy(*by, "RatingLevel")
    return (
        counts.withColumn("total_count", F.sum("count").over(level))
        .withColumn("percentage", F.col("count") / F.col("total_count") * F.lit(100.0))
        .select(*by, "RatingLevel", "TimeCategory", "count", "total_count", "percentage")
    )


def speed_share_by_rating(
    spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None, output: str | None = None
) -> DataFrame:
    """Share of each speed among each rating level's seats, per dump year.

    Written as one CSV file per year below ``output`` (a fresh folder by default) and read back.
    """
    report = speed_share(read_games(spark, tables_dir, years=years), by=("year",))
    keys = ["year", "RatingLevel", "TimeCategory"]
    return deliver_report(report, output or scratch_path(spark, "speed-share"), keys, one_file_per="year")


# Reference SQL (portable dialect) ------------------------------------------

SPEED_SHARE_BY_RATING_SQL = f"""
WITH {_sql.LATEST_GAMES.strip()},
seats AS (
  SELECT CAST(substr(dump_month, 1, 4) AS INTEGER) AS year, {_sql.share_speed(_sql.SPEEDS)} AS TimeCategory,
         unnest([WhiteElo, BlackElo]) AS Elo
  FROM latest
),
counts AS (
  SELECT year, {_sql.level('Elo')} AS RatingLevel, TimeCategory, count(*) AS count
  FROM seats GROUP BY ALL
),
totals AS (SELECT year, RatingLevel, sum(count) AS total_count FROM counts GROUP BY ALL)
SELECT c.year, c.RatingLevel, c.TimeCategory, c.count, CAST(t.total_count AS BIGINT) AS total_count,
       c.count / t.total_count * 100.0 AS percentage
FROM counts c JOIN totals t USING (year, RatingLevel)"""
