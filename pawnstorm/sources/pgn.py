"""Importing monthly archives in PGN, the text format in which chess games are published.

A game is a block of tags, a blank line, the movetext and a blank line.  Records
of many lines are read by what stands between two games, a blank line before an
opening bracket, so large files are split among tasks wherever their blocks end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.sources.dumps import GAMES_SCHEMA

BETWEEN_GAMES = "\n\n["
# A tag: its name, and its value with quotation marks and backslashes escaped.
TAG = r'(?m)^\[(\w+)\s+"((?:[^"\\]|\\.)*)"\]'
MONTH_IN_NAME = r"_(\d{4}-\d{2})\.pgn"
GAMES, UNREADABLE = "games", "unreadable"


def _typed(value: Column, kind: str) -> Column:
    return value if kind == "string" else value.try_cast(kind)


def parse_pgn(records: DataFrame) -> DataFrame:
    """Typed games from ``value``, one game's text each, and ``file``, the path it came from.

    Adds the columns of the games table to the input's.  A tag that is missing
    gives null and an empty one an empty text; of repeated tags the first counts.
    """
    text = F.when(F.col("value").startswith("["), F.col("value")).otherwise(F.concat(F.lit("["), "value"))
    parts = records.withColumn("_text", text).withColumn("_head", F.substring_index("_text", "\n\n", 1))
    parts = parts.withColumns(
        {"_names": F.regexp_extract_all("_head", F.lit(TAG), 1), "_values": F.regexp_extract_all("_head", F.lit(TAG), 2)}
    )
    moves = F.trim(F.regexp_replace(F.expr("substring(_text, length(_head) + 1)"), r"\s*\n\s*", " "))
    columns = {"dump_month": F.regexp_extract("file", MONTH_IN_NAME, 1), "Moves": F.when(moves != "", moves)}
    for field in GAMES_SCHEMA.fields:
        if field.name not in columns:
            value = F.get("_values", (F.array_position("_names", F.lit(field.name)) - 1).cast("int"))
            columns[field.name] = _typed(F.regexp_replace(value, r"\\(.)", "$1"), field.dataType.simpleString())
    return parts.select(*records.columns, *[columns[f.name].alias(f.name) for f in GAMES_SCHEMA.fields])


def import_pgn(spark: SparkSession, paths: Iterable[str], output: str) -> DataFrame:
    """Write the games of PGN files named ``..._YYYY-MM.pgn`` to ``output``, one dataset per month, and return them.

    ``paths`` are files, folders or wildcards.  Games without a ``Site`` are
    set aside with their text and file: see :func:`read_unreadable`.
    """
    lines = spark.read.option("lineSep", BETWEEN_GAMES).text([*paths]).select("value", F.col("_metadata.file_path").alias("file"))
    games = parse_pgn(lines.filter(F.trim(F.regexp_replace("value", r"\s", "")) != ""))
    readable = F.col("Site").isNotNull()
    rows = games.withColumn("kind", F.when(readable, GAMES).otherwise(UNREADABLE))
    # The text is kept only where it could not be read as a game.
    rows = rows.withColumns({c: F.when(~readable, F.col(c)) for c in ("value", "file")})
    rows.withColumn("_month", F.col("dump_month")).write.partitionBy("kind", "_month").parquet(output)
    return _read(spark, output, GAMES).select(*[f.name for f in GAMES_SCHEMA.fields])


def _read(spark: SparkSession, output: str, kind: str) -> DataFrame:
    schema = "value string, file string, kind string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GAMES_SCHEMA.fields)
    return spark.read.schema(schema).parquet(output).filter(F.col("kind") == kind)


def read_unreadable(spark: SparkSession, output: str) -> DataFrame:
    """``file`` and ``text`` of games that an import set aside."""
    return _read(spark, output, UNREADABLE).select("file", F.col("value").alias("text"))
