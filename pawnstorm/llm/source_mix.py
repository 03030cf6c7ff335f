"""Mixing sources to target weights by Sainte-Laguë apportionment.

Text is bought in blocks of equally many words.  Each source's share of the
blocks is found with Sainte-Laguë's highest quotients (a share of w words with
s blocks already has the quotient w / (2s + 1)), and each source's blocks are
apportioned among its shards the same way.  Inside a shard, documents follow a
seeded order and the shard's blocks are cut from the front of that sequence,
starting over for a second pass where a source is wanted more than once.

Shards hold a bounded number of documents, so a source with a third of all
rows is ordered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 16
SHARD_ROWS = 5_000
# Shares into which each source's rows are dealt while their number of shards is looked up.
LOOKUP_SHARES = 64


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: whole seats per party by Sainte-Laguë's highest quotients.

    ``seats`` holds the number of seats to share among the parties that agree
    in ``within``.  Rounding each party's exact share gives nearly all seats;
    only the few around the last quotient are then compared.  Parties with
    equal quotients are served in the sequence of the column ``party``.
    """
    group = Window.partitionBy(*within)
    share = F.try_divide(F.col(weight) * F.col(seats), F.sum(weight).over(group))
    # Every party takes back as many seats as rounding can have given too many.
    slack = F.ceil(share * F.count("*").over(group) / F.greatest(F.col(seats), F.lit(1))) + 1
    based = parties.withColumn("_share", F.coalesce(share, F.lit(0.0))).withColumn("_slack", F.coalesce(slack, F.lit(1)))
    based = based.withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_share") + 0.5) - F.col("_slack")).cast("long"))
    based = based.withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    bids = based.withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 2 * F.col("_slack"))))
    by_quotient = group.orderBy(F.desc(F.col(weight) / (2 * F.col("_seat") + 1)), "party", "_seat")
    won = bids.withColumn("_won", F.row_number().over(by_quotient) <= F.col("_left"))
    return (
        won.groupBy(*parties.columns)
        .agg((F.first("_sure") + F.count_if("_won")).alias("quota"))
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted of each source: ``source_key, source_size, target``.

    Sources in sequence of their names, null last, weigh ``weights``, repeated.
    A source stops at ``most`` times its size; what it cannot take is shared
    anew by weight.  Sources fill up in sequence of size per weight, which a
    running sum over the sources follows in a single pass.
    """
    every, rest = Window.partitionBy(), Window.partitionBy().orderBy("fill", "source_key")
    names = Window.partitionBy().orderBy(F.col("source").isNull(), "source")
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.least(F.sum("source_size").over(every) * F.lit(share), F.sum("limit").over(every)))
    )
    before = rest.rowsBetween(Window.unboundedPreceding, -1)
    onward = rest.rowsBetween(0, Window.unboundedFollowing)
    # The level of words per weight if this source and all later ones stay below their limit.
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = weighed.withColumn("level", level).withColumn("open", F.col("level") < F.col("fill"))
    common = F.min(F.when(F.col("open"), F.struct("fill", "source_key", "level"))).over(every)["level"]
    return leveled.withColumn("common", common).select(
        "source_key",
        "source_size",
        F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Needs ``doc_id, text, source``; other columns pass through.  Adds ``size``
    (words), ``source_size`` and ``target`` (words of the document's source,
    and how many the mix wants of it) and ``taken`` (words taken of the
    document, repeats counted, at most ``most`` times its size).  Documents
    without words are never taken.  Repeated rows are interchangeable, so
    reruns agree.
    """
    added = {"size", "source_size", "target", "taken"}
    kept = [c for c in documents.columns if c not in added]
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    shards = (
        documents.groupBy(key.alias("_source"))
        .agg(F.ceil(F.count("*") / F.lit(shard_rows)).cast("int").alias("_shards"))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SHARES - 1))))
    )
    placed = (
        documents.select(*kept, word_count("text").alias("size"), key.alias("_source"))
        .withColumn("_place", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(LOOKUP_SHARES)).cast("int"))
        .join(shards, ["_source", "_part"])
        .withColumn("_shard", F.pmod(F.xxhash64("_place"), F.col("_shards")).cast("int"))
    )
    per_shard = placed.groupBy("_source", "_shard").agg(F.sum("size").alias("shard_size"), F.first("source").alias("source"))
    sources = per_shard.groupBy("source", F.col("_source").alias("source_key")).agg(F.sum("shard_size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)

    blocks = F.round(F.sum("target").over(Window.partitionBy()) / F.lit(block_words)).cast("long")
    bidders = targets.withColumn("party", F.col("source_key")).withColumn("everyone", F.lit(0)).withColumn("blocks", blocks)
    by_source = apportion(bidders, ["everyone"], "target", "blocks").select(
        F.col("source_key").alias("_source"), "source_size", "target", F.col("quota").alias("source_blocks")
    )
    by_shard = apportion(
        per_shard.drop("source").join(by_source, "_source").withColumn("party", F.col("_shard")),
        ["_source"], "shard_size", "source_blocks",
    )
    quotas = by_shard.select(
        "_source", "_shard", "source_size", "target", "shard_size",
        F.least(F.col("quota") * F.lit(block_words), F.col("shard_size") * F.lit(most)).alias("words"),
    )
    in_shard = Window.partitionBy("_source", "_shard").orderBy("_place", "doc_id")
    before = F.coalesce(F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words_left = F.col("words") % F.greatest(F.col("shard_size"), F.lit(1)) - before
    passes = F.floor(F.col("words") / F.greatest(F.col("shard_size"), F.lit(1)))
    return (
        placed.join(quotas, ["_source", "_shard"])
        .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", words_left))).cast("long"))
        .select(*kept, "size", "source_size", "target", "taken")
    )


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the standard mix of sources takes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(documents).drop("text", "source")


def take_words(mixed: DataFrame) -> DataFrame:
    """Carry out a mix: one row per pass over a document, the last one cut to the words left.

    Takes the result of :func:`mix_sources`; documents of which nothing is
    taken go.  White space at the cut is dropped.
    """
    passes = F.ceil(F.col("taken") / F.col("size")).cast("int")
    left = F.col("taken") - (F.col("_pass") - 1) * F.col("size")
    word = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
    begun = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({word})"), F.lit(1)), F.lit(1), left.cast("int")), "")
    return (
        mixed.filter("taken > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(1), passes)))
        .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(begun))
        .drop("_pass")
    )
