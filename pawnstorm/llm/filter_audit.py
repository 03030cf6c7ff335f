"""How text filters interact: what each removes, in any sequence, and what it costs.

Five filters judge every document once.  What a sequence of filters removes
depends only on which subsets of filters a document survives, so each document
becomes a 32-bit word: bit ``s`` says whether it survives the subset ``s``.
Adding these words up bit by bit gives, for every part of the corpus, the number
of survivors of all 32 subsets at once, from which the report of all 120
sequences follows by subtraction.

The filters and what fails them:

=====  =======================================================
``A``  fewer than 100 words
``B``  fewer than 80% of the words are distinct
``C``  more than 10% of the characters are capital letters A-Z
``D``  holds one of ``#$%&*|``
``E``  a document with a smaller id has the same text
=====  =======================================================
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.session import scratch_path

FILTERS = "ABCDE"
SHORT, SAME, REPEATED = 1, 2, 16
CAPITALS, MARKED = 4, 8
SUBSETS = 1 << len(FILTERS)
_CAPITAL_LETTERS = bytes(range(65, 91))
_MARKS = b"#$%&*|"

# Survival word of each set of failed filters: a subset is survived if it holds none of them.
SURVIVES = np.array(
    [sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32
)

# Whom the survivors are counted among.
ALL, GOOD, TOXIC = 0, 1, 2


def failed_filters(text: bytes, characters: int) -> int:
    """Filters that a text fails by itself, as a sum of their bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITAL_LETTERS))
    return (
        SHORT * (len(words) < 100)
        + SAME * (100 * len(set(words)) < 80 * len(words))
        + CAPITALS * (100 * capitals > 10 * characters)
        + MARKED * (len(text.translate(None, _MARKS)) < len(text))
    )


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save adders take three words of one weight at a time and leave their
    sum and their carry, so all 32 counters advance with a few bitwise steps.
    """
    counts = np.zeros(32, np.int64)
    weight, carried = 1, [words.astype(np.uint32, copy=False)]
    while carried:
        now, carried = np.concatenate(carried), []
        while len(now) > 2:
            third = len(now) // 3
            a, b, c = now[: 3 * third].reshape(3, third)
            either = a ^ b
            carried.append((a & b) | (c & either))
            now = np.concatenate([either ^ c, now[3 * third :]])
        for word in now.tolist():
            counts += weight * ((word >> np.arange(32)) & 1)
        weight *= 2
    return counts


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch["text"], "")
        sizes = pc.utf8_length(texts).to_pylist()
        texts = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "failed": pa.array(map(failed_filters, texts, sizes), pa.int32()),
                "digest": pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary()),
            }
        )


def _count_survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = SURVIVES[batch["failed"].to_numpy()]
        for part, rows in batch.groupby("part").indices.items():
            for kind, members in ((ALL, rows), (GOOD, rows[batch["good"].to_numpy()[rows]]), (TOXIC, rows[batch["toxic"].to_numpy()[rows]])):
                counts = count_bits(words[members])
                yield pd.DataFrame({"part": part, "counter": kind * SUBSETS + np.arange(SUBSETS), "n": counts})


def count_survivors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Survivors of every subset of filters: ``part`` and a map ``n`` from counters to documents.

    Counter ``kind * 32 + subset`` counts survivors of a subset among all, good
    or toxic documents of a part.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "filter-audit")
    lean = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    lean.mapInArrow(_judge, "doc_id long, part string, failed int, digest binary").write.parquet(path)
    judged = spark.read.parquet(path)
    # One row per text is joined by its own id, so thousands of copies do not meet in one task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    is_copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    rows = judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part",
        (F.col("failed") + F.when(is_copy, REPEATED).otherwise(0)).alias("failed"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )
    counted = rows.mapInPandas(_count_survivors, "part string, counter int, n long").groupBy("part", "counter").agg(F.sum("n").alias("n"))
    return counted.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("counter", "n"))).alias("n"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Report every sequence of the filters, step by step, for each ``lang``.

    ``documents`` needs ``doc_id, text, lang``; ``labels`` has ``doc_id,
    quality, toxic``.  Returns, for each part, sequence (``filter_order``) and
    step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (they
    fail its filter but were gone), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed ones labelled so), and
    ``shapley``, what the filter removes summed over all sequences.

    A null text counts as empty and a null ``lang`` as the part ``''``.  A
    document without an id is never a later copy.  Rows that share an id are
    not copies of each other.  A label counts if any row of the document has
    it.  Without documents there are no parts and no rows.
    """
    bit = F.expr("transform(split(filter_order, ''), f -> shiftleft(1, ascii(f) - 65))")

    def joined(first: Column | int, length: Column | int) -> Column:
        return F.aggregate(F.slice("bits", first, length), F.lit(0), lambda all_, one: all_ + one)

    steps = (
        count_survivors(documents, labels)
        .withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])))
        .withColumn("bits", bit)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.element_at("bits", F.col("step")))
        .withColumn("before", joined(F.lit(1), F.col("step") - 1))
    )

    def survivors(subset: Column, kind: int = ALL) -> Column:
        return F.element_at("n", (subset + kind * SUBSETS).cast("int"))

    after, every = F.col("before") + F.col("own"), F.lit(SUBSETS - 1)
    lost = {kind: survivors(F.col("before"), kind) - survivors(after, kind) for kind in (ALL, GOOD, TOXIC)}
    report = steps.select(
        "part",
        "filter_order",
        "step",
        survivors(after).alias("kept"),
        lost[ALL].alias("removed"),
        (survivors(F.lit(0)) - survivors(F.col("own")) - lost[ALL]).alias("redundant"),
        (survivors(every - F.col("own")) - survivors(every)).alias("unique_fails"),
        lost[GOOD].alias("good_lost"),
        lost[TOXIC].alias("toxic_lost"),
        "own",
    )
    sums = report.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return report.join(sums, ["part", "own"]).drop("own")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the filters over all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return audit_filters(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
