"""Checks of every dump against itself, the accounts and the list of dumps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions.dates import game_month, start_time
from pawnstorm.operators.names import match_names
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import read_games, read_table


def checked_games(games: DataFrame, players: DataFrame, dump_months: DataFrame) -> DataFrame:
    """Games with ``checks``, a map from each check to whether the row fails it; null where it does not apply.

    All rows count, repeats included.  Both accounts are looked up by exact
    name, and all checks are made in one pass over the joined rows.
    """
    clocks = dump_months.select(F.col("month").alias("dump_month"), F.col("has_clock_comments").alias("_clocks"))
    has_moves = F.col("Moves").isNotNull()
    commented = has_moves & F.col("TimeControl").contains("+") & F.col("_clocks")
    last_token = F.element_at(F.split(F.regexp_replace("Moves", r"^\s+|\s+$", ""), r"\s+"), -1)
    # Movetext is judged before the accounts are joined, so that counting need not shuffle it.
    rows = games.join(F.broadcast(clocks), "dump_month", "left").withColumns(
        {
            "_token": F.when(has_moves, last_token != F.col("Result")),
            "_clockless": F.when(commented, ~F.col("Moves").contains("%clk")),
            "_start": start_time(),
        }
    )
    for side in ("White", "Black"):
        account = F.struct(F.col("created_at").alias("created"), F.col("closed_at").alias("closed"))
        rows = match_names(rows, side, players.select("username", account.alias(f"_{side}")))
    accounts = [F.col("_White"), F.col("_Black")]

    def either(test: Callable[[Column], Column]) -> Column:
        return F.coalesce(test(accounts[0]), F.lit(False)) | F.coalesce(test(accounts[1]), F.lit(False))

    checks = {
        "result_token": F.col("_token"),
        "unknown_player": accounts[0].isNull() | accounts[1].isNull(),
        "before_creation": either(lambda a: F.col("_start") < a["created"]),
        "after_closure": either(lambda a: F.col("_start") > a["closed"]),
        "early_dump": F.col("dump_month") < game_month(),
        "missing_clocks": F.col("_clockless"),
    }
    pairs = [x for name, failed in checks.items() for x in (F.lit(name), failed)]
    return rows.select(*games.columns, F.create_map(*pairs).alias("checks"))


def archive_consistency_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """How many games of each dump every check looked at, and how many failed.

    Failing games are written to ``output`` (a fresh folder by default), one
    folder per check.
    """
    tables = [read_table(spark, tables_dir, t) for t in ("players", "dump_months")]
    checked = checked_games(read_games(spark, tables_dir), *tables)
    failing = checked.select("*", F.explode("checks").alias("check", "failed")).filter("failed").drop("checks", "failed")
    failing.write.partitionBy("check").parquet(output or scratch_path(spark, "inconsistent-games"))
    return (
        checked.select("dump_month", F.explode("checks").alias("check", "failed"))
        .filter("failed IS NOT NULL")
        .groupBy("check", "dump_month")
        .agg(F.count("*").alias("checked"), F.count_if("failed").alias("failed"))
    )
