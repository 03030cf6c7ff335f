"""Near-duplicate vectors: find pairs with a high cosine and group them.

Each vector gets a code per table: the signs of its products with random
hyperplanes.  Vectors that share a code in some table are compared exactly, in
double precision.  Codes are as long as the logarithm of the number of
vectors, so buckets keep their size as a collection grows, and there are as
many tables as it takes to miss a pair at the threshold once in a thousand.
A pair that meets in several tables is counted in the first one only.
Components of the links are found with distributed star contraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.components import connected_components
from pawnstorm.llm.grouping import by_unit, groups, meet
from pawnstorm.session import RoundTables

# Vectors that one task compares at a time.
BUCKET_ROWS = 4000


def hashing_plan(vectors: int, threshold: float, missed: float = 1e-3) -> tuple[int, int]:
    """Bits per code and number of tables for a collection of ``vectors``."""
    bits = min(30, max(8, math.ceil(math.log2(max(vectors, 2)))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-agree))


def smallest_linked(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by ``links``, a symmetric matrix."""
    least = ids.copy()
    waiting = links.any(axis=1)
    for start in np.argsort(ids, kind="stable"):
        front = np.array([start]) if waiting[start] else np.empty(0, np.int64)
        while len(front):
            waiting[front] = False
            least[front] = ids[start]
            front = (links[front].any(axis=0) & waiting).nonzero()[0]
    return least


def compare_bucket(table: int, unit: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per vector of a bucket: how many other rows it links with first here, and the least id that these links reach."""
    vectors = np.stack(unit["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    codes = np.stack(unit["codes"].to_numpy())
    ids, weights = unit["id"].to_numpy(), unit["copies"].to_numpy()
    new = (vectors @ vectors.T) >= threshold
    np.fill_diagonal(new, False)
    for earlier in range(table):
        new &= codes[:, earlier, None] != codes[None, :, earlier]
    if unit["cross"].iat[0]:
        tiles = unit["tile"].to_numpy()
        new &= tiles[:, None] != tiles[None, :]
    counts = new @ weights
    least = smallest_linked(new, ids)
    some = counts > 0
    return pd.DataFrame({"id": ids[some], "links": counts[some], "least": least[some]})


def near_vectors(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    Needs ``vec_id`` (long), ``embedding`` (array of floats) and ``label``.
    Returns one row per input row: ``vec_id, n_links, component_id, kept``;
    one vector per component is kept, the one with the smallest id.  Vectors
    that are null, empty, zero or hold null or non-finite numbers, and
    vectors without a label, link with nothing.  Lengths must agree to link.
    """
    saved = RoundTables(spark, "near-vectors")
    embeddings = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.col("label").cast("string").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        embeddings.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    total = embeddings.count()
    bits, tables = hashing_plan(total, threshold)

    def sign_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits)
        for batch in batches:
            codes = []
            for vector in batch["embedding"]:
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((tables * bits, size))
                codes.append((planes[size] @ vector > 0).reshape(tables, bits) @ powers)
            yield batch.assign(codes=codes)

    coded = saved.save(
        usable.mapInPandas(sign_codes, "label string, embedding array<float>, id long, copies long, codes array<long>"),
        pinned=True,
    )
    buckets = coded.select("id", "label", F.size("embedding").alias("length"), F.posexplode("codes").alias("table", "code"))
    buckets = buckets.select("id", "table", F.concat_ws("/", "table", "length", "code", "label").alias("bucket"))
    units = meet(buckets, "bucket", "id", F.lit(1), BUCKET_ROWS, total * tables).drop("bucket").withColumnRenamed("id", "member")
    rows = coded.join(units, F.col("id") == F.col("member")).drop("member", "label")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in groups(batches):
            yield compare_bucket(int(unit["table"].iat[0]), unit, threshold)

    links = saved.save(by_unit(rows).mapInPandas(compare, "id long, links long, least long"), pinned=True)
    per_vector = links.groupBy("id").agg(F.sum("links").alias("links"))
    keyed = embeddings.join(
        coded.select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), "id", "copies"),
        (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")),
        "left",
    )
    owners = saved.save(keyed.select("vec_id", "id", "copies"), pinned=True)
    edges = links.select(F.col("id").alias("a"), F.col("least").alias("b")).unionByName(
        owners.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    )
    found = connected_components(spark, edges).withColumnRenamed("id", "vertex")
    return (
        owners.join(per_vector, "id", "left")
        .join(found, F.col("vec_id") == F.col("vertex"), "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
