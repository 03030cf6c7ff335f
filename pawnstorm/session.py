"""Session helpers: shared scratch folders and recommended settings.

Jobs that must cut lineage or stage intermediate tables write below the
folder named by ``spark.checkpoint.dir`` (a shared, cluster-visible location).
That setting is read from the session; :func:`ensure_checkpoint_dir` only sets
one when the session has none (as in tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; callers can pass them to the builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class RoundTables:
    """Vertex tables of an iterative job, written to the shared checkpoint folder.

    Writing a round's table and reading it back cuts the lineage with one job
    (a reliable ``checkpoint()`` computes its input twice unless cached), and
    a lost executor recomputes nothing older than the last written round.
    Only folders created by this object in this run are removed, once a newer
    round has replaced them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = scratch_path(spark, name)
        self.count = 0
        self.live: list[str] = []

    def save(self, df, pinned: bool = False, keep: int = 3):
        """Write ``df`` and return it read back.

        Unpinned tables rotate: only the ``keep`` latest stay on storage.
        Pinned tables (inputs reused by every round) stay for the whole run.
        """
        path = f"{self.base}/round-{self.count:05d}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        if not pinned:
            self.live.append(path)
            while len(self.live) > keep:
                self._remove(self.live.pop(0))
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
