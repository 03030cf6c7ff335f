"""Keeping the ply table current as monthly dumps arrive.

The ply table is stored partitioned by ``dump_month``: the month of the row a
game's plies came from (its latest dump with evals).  Months are processed in
order, in batches.  For each batch:

1. plies of the batch's games with evals (latest copy per game within the
   batch) are built;
2. the months under which those games are already stored are looked up.  Each
   game keeps the later of its two months, so neither the sequence of loads nor
   the size of a batch matters;
3. the batch's months, and stored months that lose a game, are written and
   recorded in one step.

A rerun skips recorded months.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.operators.plies import PLY_METRIC_COLUMNS, latest_eval_games, ply_table
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import read_games, read_table
from pawnstorm.sources.tables import LabelledTable

INCREMENTAL_COLUMNS = ["game_id", "move_index", "dump_month", *PLY_METRIC_COLUMNS[2:]]
INCREMENTAL_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("move_index", T.IntegerType()),
        T.StructField("player", T.StringType()),
        T.StructField("player_elo", T.IntegerType()),
        T.StructField("centipawns", T.DoubleType()),
        T.StructField("win_percent_before", T.DoubleType()),
        T.StructField("win_percent", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("time_spent", T.IntegerType()),
        T.StructField("TimeControl", T.StringType()),
        T.StructField("dump_month", T.StringType()),
    ]
)

# Months handled per step; a step is atomic and logged as a whole.
DEFAULT_BATCH_MONTHS = 12


def _batch_plies(spark: SparkSession, tables_dir: str, months: list[str]) -> DataFrame:
    games = latest_eval_games(read_games(spark, tables_dir, months=months))
    return ply_table(games, "game_id", ["dump_month"]).select(*INCREMENTAL_SCHEMA.fieldNames())


def _placed_games(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Games of ``new`` that are stored already: ``game_id``, ``held`` (stored month), ``month`` (new one)."""
    ids = new.select("game_id", F.col("dump_month").alias("month")).distinct()
    held = stored.select("game_id", F.col("dump_month").alias("held")).distinct()
    return held.join(ids, "game_id")


def update_ply_table(
    spark: SparkSession,
    tables_dir: str,
    table_dir: str,
    months: Iterable[str] | None = None,
    batch_months: int = DEFAULT_BATCH_MONTHS,
) -> DataFrame:
    """Bring ``table_dir`` up to date with the requested months; returns the table."""
    table = LabelledTable(spark, f"{table_dir}/plies", INCREMENTAL_SCHEMA)
    if months:
        wanted = sorted(set(months))
    else:
        wanted = sorted(r.month for r in read_table(spark, tables_dir, "dump_months").select("month").collect())
    finished = table.manifest()["done"]
    todo = [m for m in wanted if m not in finished]
    for start in range(0, len(todo), batch_months):
        batch = todo[start : start + batch_months]
        new = _batch_plies(spark, tables_dir, batch)
        touched: list[str] = []
        placed = None
        if table.manifest()["parts"]:
            placed = _placed_games(new, table.read()).persist()
            touched = [r.held for r in placed.filter("month > held").select("held").distinct().collect()]
            new = new.join(placed.filter("held > month").select("game_id"), "game_id", "left_anti")
            if touched:
                moved = placed.filter("month > held").select("game_id")
                new = new.unionByName(table.read(touched).join(moved, "game_id", "left_anti"))
        table.replace(new, [*batch, *touched], dict.fromkeys(batch, "loaded"))
        if placed is not None:
            placed.unpersist()
    return table.read().select(*INCREMENTAL_COLUMNS)


def incremental_ply_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the ply table month by month into a fresh folder (or ``table_dir``)."""
    return update_ply_table(spark, tables_dir, table_dir or scratch_path(spark, "plies"))
