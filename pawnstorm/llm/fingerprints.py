"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint keeps the k smallest hashes of a document's five-word shingles.
Fingerprints of parts merge into the fingerprint of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles without
the texts.  Documents with fewer than k shingles are represented exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm.llm.shingles import shingle_hashes

SIZE = 128
# A written hash has 48 bits: six bytes, eight characters.
_BITS = 48
# Rows of neighbouring ids that one task handles, and the most ranges of ids.
RANGE_ROWS, MOST_RANGES = 4000, 2000


def sketch(text: str | None, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest shingle hashes of a text, ascending; none without words."""
    hashes = np.unique(shingle_hashes(text) >> np.uint64(64 - _BITS))
    return hashes[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of the union of what ``a`` and ``b`` describe."""
    return np.union1d(a, b)[:size]


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**_BITS / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity; two empty texts are alike, an empty and a full one are not."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_count(merge(a, b, size), size)
    return min(1.0, common / distinct_count(a, size))


def write_sketch(a: np.ndarray) -> str:
    """Text form of a sketch: base64 of its hashes, most significant byte first."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def read_sketch(written: str) -> np.ndarray:
    """Inverse of :func:`write_sketch`."""
    raw = np.frombuffer(base64.b64decode(written), np.uint8).reshape(-1, 6)
    padded = np.zeros((len(raw), 8), np.uint8)
    padded[:, 2:] = raw
    return padded.view(">u8").ravel().astype(np.uint64)


def fingerprint_documents(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id`` and ``hashes`` (ascending, at most ``size``) per row; a null text has none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": [sketch(t, size).view(np.int64) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, hashes array<long>")


def merge_fingerprints(fingerprints: DataFrame, by: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per value of ``by`` from the ``hashes`` of its rows.

    Only the smallest ``size`` hashes of each value leave a task, so a value
    with a third of all rows is merged by all tasks.
    """
    smallest = Window.partitionBy(by).orderBy("hash")
    return (
        fingerprints.select(by, F.explode("hashes").alias("hash"))
        .distinct()
        .withColumn("rank", F.row_number().over(smallest))
        .filter(F.col("rank") <= size)
        .groupBy(by)
        .agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
    )


def with_next(documents: DataFrame) -> DataFrame:
    """Deal rows into ranges of ids so that each row's successor is in the same range.

    Adds ``range``, ``place`` (to sort descending) and ``borrowed``: each range
    also holds a copy of the first row of the range below it, and the lowest
    one a copy of the very first row.  The texts are not read on the driver.
    """
    place = F.struct(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("hash")
    )
    rows = documents.select("doc_id", "text", place.alias("place"))
    ids = F.coalesce("doc_id", F.lit(-(2**63)))
    count = documents.count()
    ranges = max(1, min(MOST_RANGES, count // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = documents.agg(F.percentile_approx(ids, shares, 20 * MOST_RANGES)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    number = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b < ids))
    rows = rows.withColumn("range", number)
    firsts = {r["range"]: r["top"] for r in rows.groupBy("range").agg(F.max("place").alias("top")).collect()}
    taken = sorted(firsts)
    lenders = [(firsts[r]["id"], firsts[r]["hash"], taken[(i + 1) % len(taken)]) for i, r in enumerate(taken)]
    spark = documents.sparkSession
    lent = spark.createDataFrame(lenders, "id long, hash long, borrower int")
    copies = (
        rows.join(F.broadcast(lent), (F.col("place.id") == F.col("id")) & (F.col("place.hash") == F.col("hash")))
        .dropDuplicates(["id", "hash", "borrower"])
        .select("doc_id", "text", "place", F.col("borrower").alias("range"), F.lit(True).alias("borrowed"))
    )
    return rows.withColumn("borrowed", F.lit(False)).unionByName(copies)


def compare_with_edits(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with it.

    The edited copy has the second half of the text replaced by the beginning
    of the next document, in descending ``doc_id``; the last one is followed by
    the first.  Rows that share an id follow each other by a hash of the text,
    null ids come last, and a null text counts as empty.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` per row.
    """
    def row(doc: tuple, following: tuple) -> tuple:
        doc_id, text, own, _ = doc
        cut = len(text) // 2
        edited = text[: len(text) - cut] + following[1][:cut]
        other = sketch(edited, size)
        return (
            doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), write_sketch(own), write_sketch(other),
            resemblance(own, other, size), resemblance(own, following[2], size),
        )

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            out = []
            for doc_id, text, number in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["range"]):
                text = text or ""
                doc = (None if doc_id is pd.NA else doc_id, text, sketch(text, size), number)
                if before is not None and before[3] == number:
                    out.append(row(before, doc))
                before = doc
            frame = pd.DataFrame(out, columns=columns)
            yield frame.astype({"doc_id": "Int64"})

    dealt = with_next(documents).repartition("range")
    in_order = dealt.sortWithinPartitions("range", "borrowed", F.desc("place")).select("doc_id", "text", "range")
    return in_order.mapInPandas(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
