"""Reading monthly game dumps.

Games arrive as one Parquet dataset per month.  Two layouts are supported:

* a *table* folder holding ``games.parquet`` (one file or a folder of parts,
  possibly partitioned by ``dump_month``) whose ``dump_month`` column names the
  period of each row;
* a folder of monthly files named ``..._YYYY-MM.parquet``, where the period is
  taken from the file name (:func:`read_monthly_files`).

Requested months are de-duplicated, so a month asked for twice is read once,
and the month filter is a plain ``IN`` on ``dump_month`` that reaches the scan
(partition pruning for partitioned tables, row-group skipping otherwise).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.functions.dates import dump_year

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("Site", T.StringType()),
        T.StructField("dump_month", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("White", T.StringType()),
        T.StructField("Black", T.StringType()),
        T.StructField("Result", T.StringType()),
        T.StructField("UTCDate", T.StringType()),
        T.StructField("UTCTime", T.StringType()),
        T.StructField("WhiteElo", T.IntegerType()),
        T.StructField("BlackElo", T.IntegerType()),
        T.StructField("WhiteRatingDiff", T.IntegerType()),
        T.StructField("BlackRatingDiff", T.IntegerType()),
        T.StructField("WhiteTitle", T.StringType()),
        T.StructField("BlackTitle", T.StringType()),
        T.StructField("ECO", T.StringType()),
        T.StructField("Opening", T.StringType()),
        T.StructField("Termination", T.StringType()),
        T.StructField("TimeControl", T.StringType()),
        T.StructField("Moves", T.StringType()),
    ]
)

GAME_COLUMNS = [f.name for f in GAMES_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the tables folder, with its own Parquet schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def months_of_years(years: Iterable[int]) -> list[str]:
    """The twelve zero-padded ``YYYY-MM`` labels of each year, each once, in order."""
    return [f"{y:04d}-{m:02d}" for y in sorted({int(y) for y in years}) for m in range(1, 13)]


def month_filter(months: Iterable[str] | None = None, years: Iterable[int] | None = None) -> Column | None:
    wanted: set[str] = set()
    if months:
        wanted |= {str(m) for m in months}
    if years:
        wanted |= set(months_of_years(years))
    if not wanted:
        return None
    return F.col("dump_month").isin(sorted(wanted))


def read_games(
    spark: SparkSession,
    tables_dir: str,
    months: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    declared_schema: bool = True,
) -> DataFrame:
    """Games of the requested months (all months when none are named).

    With ``declared_schema`` the scan uses :data:`GAMES_SCHEMA`, so ratings are
    read as integers whatever the footer says and no schema inference pass is
    needed across many files.
    """
    reader = spark.read
    if declared_schema:
        reader = reader.schema(GAMES_SCHEMA)
    df = reader.parquet(table_path(tables_dir, "games"))
    cond = month_filter(months, years)
    return df if cond is None else df.filter(cond)


def read_monthly_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Games from monthly files named ``..._YYYY-MM.parquet``, with their ``year`` and ``month``.

    ``paths`` mixes paths and wildcards; a file that several of them match is
    read once.  ``dump_month``, ``year`` and ``month`` come from the file's
    name.  Raises ``FileNotFoundError`` if a path or wildcard matches nothing.
    """
    files: set[str] = set()
    for path in paths:
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        if not found:
            raise FileNotFoundError(path)
        files |= {f.getPath().toString() for f in found}
    label = F.regexp_extract(F.col("_metadata.file_path"), r"_(\d{4}-\d{2})\.parquet", 1)
    games = spark.read.schema(GAMES_SCHEMA).parquet(*sorted(files)).withColumn("dump_month", label)
    return games.withColumns({"year": dump_year("dump_month"), "month": F.substring("dump_month", 6, 2).try_cast("int")})


def with_period(games: DataFrame) -> DataFrame:
    """Adds ``year`` (int) and ``Date`` (the year as text) from ``dump_month``."""
    return games.withColumn("year", dump_year("dump_month")).withColumn("Date", F.substring("dump_month", 1, 4))
