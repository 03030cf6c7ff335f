"""Resumable monthly ingest into a typed, period-labelled games table.

``ingest_months`` reads the requested monthly dumps with the declared games
schema, labels each row with ``year`` and ``month`` (integers from
``dump_month``) and ``game_id``, and writes the table partitioned by
``dump_month``.  Rows that downstream jobs cannot use (no movetext, or a time
control that is neither ``-`` nor two integers joined by ``+``) are also
written to a quarantine table with a reason; they stay in the main table.

Months are loaded a few at a time and recorded together with their rows, so a
rerun after a stop loads only what is missing and every month's rows appear
exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.timecontrol import is_well_formed
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import GAME_COLUMNS, GAMES_SCHEMA, read_games, read_table
from pawnstorm.sources.tables import LabelledTable

INGESTED_COLUMNS = [*GAME_COLUMNS, "year", "month", "game_id"]
INGESTED_SCHEMA = T.StructType(
    [*GAMES_SCHEMA.fields, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
     T.StructField("game_id", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType([*INGESTED_SCHEMA.fields, T.StructField("reason", T.StringType())])


def label_rows(games: DataFrame) -> DataFrame:
    return games.select(
        *GAME_COLUMNS,
        F.substring("dump_month", 1, 4).try_cast("int").alias("year"),
        F.substring("dump_month", 6, 2).try_cast("int").alias("month"),
        mt.game_id().alias("game_id"),
    )


def quarantine_reason() -> F.Column:
    return F.concat_ws(
        ";",
        F.when(F.col("Moves").isNull(), F.lit("null_moves")),
        F.when(~is_well_formed("TimeControl"), F.lit("bad_time_control")),
    )


def ingest_months(
    spark: SparkSession, tables_dir: str, output_dir: str, months: Iterable[str] | None = None, step: int = 12
) -> DataFrame:
    """Load the requested months (all when none) into ``output_dir``; returns the loaded table.

    ``step`` months are written by one job and recorded when it ends.
    """
    table = LabelledTable(spark, f"{output_dir}/games", INGESTED_SCHEMA)
    quarantine = LabelledTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
    if months:
        wanted = sorted(set(months))
    else:
        wanted = sorted(r.month for r in read_table(spark, tables_dir, "dump_months").select("month").collect())
    loaded = table.manifest()["done"]
    todo = [m for m in wanted if m not in loaded]
    for start in range(0, len(todo), step):
        batch = todo[start : start + step]
        rows = label_rows(read_games(spark, tables_dir, months=batch))
        flagged = rows.withColumn("reason", quarantine_reason()).filter(F.col("reason") != "")
        quarantine.replace(flagged, batch)
        table.replace(rows, batch, dict.fromkeys(batch, "loaded"))
    return table.read(wanted).select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return LabelledTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA).read()


def ingest_monthly_dumps(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every month into a fresh table below the checkpoint folder (or ``output_dir``)."""
    return ingest_months(spark, tables_dir, output_dir or scratch_path(spark, "ingest"))
