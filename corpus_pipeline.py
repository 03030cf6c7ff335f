"""From raw documents to token ids: the corpus preparation pipeline.

``STAGES`` lists the steps in sequence.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame that is written as Parquet and read again as the next
step's ``docs``.  All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm import byte_bpe, jaccard_join, perplexity, secret_scan, source_mix
from pawnstorm.session import scratch_path


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted texts finds improbable."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return perplexity.judge_quality(docs, labels).filter("keep").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Documents without an id are kept; of rows that repeat id and text, one stays.
    """
    groups = jaccard_join.near_copies(spark, docs)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a mask; ``n_chars`` follows the new text."""
    return _recount(secret_scan.redact(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or shorten documents so that sources have their target weights.

    A document taken more than once has that many rows; the last one holds the
    words that remain to be taken, from the start of the text; ``n_chars``
    follows the new text.
    """
    return _recount(source_mix.take_words(source_mix.mix_sources(docs)).select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next one starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
