"""Deduplication and data-quality reports over the raw dump rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.dates import game_month, months_between_labels
from pawnstorm.operators.dedupe import latest_copy, latest_facts
from pawnstorm.plans import sql_fragments as _sql
from pawnstorm.session import scratch_path
from pawnstorm.sources.dumps import GAME_COLUMNS, GAMES_SCHEMA, read_games
from pawnstorm.sources.tables import LabelledTable


def dedupe_games_frame(games: DataFrame) -> DataFrame:
    """One row per ``Site``: the copy from the greatest dump month, all columns unchanged."""
    return latest_copy(games, "Site", "dump_month").select(*GAME_COLUMNS)


def store_games(games: DataFrame, table: LabelledTable) -> None:
    """Make the deduplicated ``games`` the whole content of ``table``."""
    table.replace(dedupe_games_frame(games), table.manifest()["parts"])


def late_arrivals_by_dump_frame(games: DataFrame) -> DataFrame:
    lagged = games.select(
        "dump_month", "Site", months_between_labels(game_month("UTCDate"), F.col("dump_month")).alias("lag")
    ).filter(F.col("lag") != 0)
    return lagged.groupBy("dump_month", "lag").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Site").alias("games")
    )


def repeated_games_report_frame(games: DataFrame) -> DataFrame:
    """Games held by two or more rows, with copy counts and whether the copies agree.

    Movetext is reduced to a SHA-256 digest on the scan side, so the grouping
    shuffle carries 64 characters per copy instead of the movetext.
    """
    rows = games.select(
        mt.game_id().alias("game_id"), "dump_month", F.sha2(F.col("Moves"), 256).alias("_digest")
    )
    agg = rows.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("dump_month")).cast("long").alias("n_dumps"),
        F.min("dump_month").alias("first_dump"),
        F.max("dump_month").alias("last_dump"),
        F.count("_digest").alias("_n_text"),
        F.min("_digest").alias("_lo"),
        F.max("_digest").alias("_hi"),
    )
    same = (F.col("_n_text") == 0) | ((F.col("_n_text") == F.col("n_rows")) & (F.col("_lo") == F.col("_hi")))
    return agg.filter(F.col("n_rows") >= 2).select(
        "game_id", "n_rows", "n_dumps", "first_dump", "last_dump", same.alias("same_moves")
    )


def movetext_profile_by_month_frame(games: DataFrame) -> DataFrame:
    has_eval = F.coalesce(F.col("Moves").contains("%eval"), F.lit(False))
    has_clock = F.coalesce(F.col("Moves").contains("%clk"), F.lit(False))
    broken = (has_eval | has_clock) & (mt.comment_count("Moves") != mt.move_number_count("Moves"))
    facts = {"with_eval": has_eval, "with_clock": has_clock, "null_moves": F.col("Moves").isNull(), "broken": broken}
    g = latest_facts(games, *[fact.alias(name) for name, fact in facts.items()])
    return g.groupBy("dump_month").agg(
        F.count(F.lit(1)).alias("games"), *[F.count_if(name).alias(name) for name in facts]
    )


# Job functions --------------------------------------------------------------


def dedupe_games(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one row per game across all dumps, the latest copy, to ``output`` and read the table back."""
    table = LabelledTable(spark, output or scratch_path(spark, "games"), GAMES_SCHEMA)
    store_games(read_games(spark, tables_dir), table)
    return table.read()


def late_arrivals_by_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and games each dump delivers late, by months of delay."""
    return late_arrivals_by_dump_frame(read_games(spark, tables_dir))


def repeated_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games occurring in more than one row, with copies, dumps and agreement."""
    return repeated_games_report_frame(read_games(spark, tables_dir))


def movetext_profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump: games with evals, clocks, no moves, or a ply missing its comment."""
    return movetext_profile_by_month_frame(read_games(spark, tables_dir))


# Reference SQL (portable dialect) ------------------------------------------

DEDUPE_GAMES_SQL = f"WITH {_sql.LATEST_GAMES.strip()}\nSELECT * FROM latest"

LATE_ARRIVALS_BY_DUMP_SQL = """
WITH r AS (
  SELECT dump_month, Site,
         (CAST(substr(dump_month, 1, 4) AS INTEGER) * 12 + CAST(substr(dump_month, 6, 2) AS INTEGER))
       - (CAST(substr(UTCDate, 1, 4) AS INTEGER) * 12 + CAST(substr(UTCDate, 6, 2) AS INTEGER)) AS lag
  FROM games
)
SELECT dump_month, CAST(lag AS INTEGER) AS lag, count(*) AS rows, count(DISTINCT Site) AS games
FROM r WHERE lag <> 0 GROUP BY ALL"""

REPEATED_GAMES_REPORT_SQL = """
WITH r AS (SELECT sha256(concat_ws('||', Site, UTCDate, UTCTime)) AS game_id, dump_month, Moves FROM games)
SELECT game_id, count(*) AS n_rows, count(DISTINCT dump_month) AS n_dumps, min(dump_month) AS first_dump,
       max(dump_month) AS last_dump,
       (count(Moves) = 0) OR (count(Moves) = count(*) AND count(DISTINCT Moves) = 1) AS same_moves
FROM r GROUP BY game_id HAVING count(*) >= 2"""

MOVETEXT_PROFILE_BY_MONTH_SQL = f"""WITH {_sql.LATEST_GAMES.strip()},
f AS (
  SELECT dump_month, Moves, coalesce(contains(Moves, '%eval'), false) AS e, coalesce(contains(Moves, '%clk'), false) AS c,
         len(regexp_extract_all(Moves, '\\{{')) AS comments,
         len(regexp_extract_all(' ' || Moves, '[^\\d.](\\d+\\.(?:\\.\\.)?\\s)')) AS numbers
  FROM latest
)
SELECT dump_month, count(*) AS games, count(*) FILTER (WHERE e) AS with_eval, count(*) FILTER (WHERE c) AS with_clock,
       count(*) FILTER (WHERE Moves IS NULL) AS null_moves,
       count(*) FILTER (WHERE (e OR c) AND comments <> numbers) AS broken
FROM f GROUP BY ALL"""
