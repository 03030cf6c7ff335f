"""Writing and reading reports and exported tables.

Reports are small: they are written as CSV with a header, either as one file
(``single_file=True``: one partition, for hand-off to people and charts) or as
multi-part CSV.  The ply table is large and is exported as Parquet (or CSV)
in a chosen number of files.  All writes overwrite their target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str, single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with the report as CSV with a header.

    ``single_file`` writes one part.  A sorted report keeps its order because
    the single partition comes from ``coalesce`` after the global sort.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report` with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def deliver_report(report: DataFrame, path: str, keys: list[str], one_file_per: str | None = None, single_file: bool = False) -> DataFrame:
    """Write a report sorted by ``keys`` and return what was written, in the same sequence.

    The report is one file, one for each value of a column, or several whose
    names follow the sequence of their rows.
    """
    if one_file_per:
        write_report(report.repartition(one_file_per).sortWithinPartitions(*keys), path, partition_by=[one_file_per])
    else:
        write_report(report.orderBy(*keys), path, single_file)
    return read_report(report.sparkSession, path, report.schema).select(*report.columns).orderBy(*keys)


def export_plies(plies: DataFrame, path: str, fmt: str = "parquet", n_files: int | None = None) -> None:
    """Overwrite ``path`` with the ply table in ``n_files`` parts (Parquet or CSV).

    Each game's plies land in one file, which keeps per-game reads local.
    Without ``n_files`` there is a file per partition of the table, which saves
    shuffling the plies.
    """
    out = plies.repartition(n_files, "game_id") if n_files else plies
    writer = out.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
