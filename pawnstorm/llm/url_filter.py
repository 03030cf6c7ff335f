"""Allow and block rules for URLs, matched by a sorted sweep over nested intervals.

A rule names a host, which includes its subdomains, and the start of a path.
Written with its host reversed (``com.example``) and followed by its path, a
rule is a prefix, and a prefix is an interval of sorted keys.  Intervals of
prefixes nest or are disjoint, so one pass over rules and URLs in sorted order
can keep a stack of the open rules; the innermost open one is the longest that
fits.  The stack is a running depth: at depth d, the innermost open rule is the
last one that was opened at depth d.

Every URL enters the sweep once per host suffix that could match a rule.  The
sweep runs separately for each top-level label and, where a label has many
URLs, in several shares of them; each share gets all rules of its label.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The rules that the crawl job applies: verdict, host, start of path.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# URL keys that one sweep handles.
SWEEP_ROWS = 250_000
_END_OF_HOST = "\x00"
_AFTER_ALL = "\U0010ffff"


def url_host(url: str | Column) -> Column:
    """Lower-cased host: from after ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit(""))


def url_path(url: str | Column) -> Column:
    """Path: what follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def rules_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", sweep_rows: int = SWEEP_ROWS) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    Needs ``page_id`` and ``url``; ``rules`` has ``verdict, host, path``.
    Returns one row per input row: ``page_id, host, path, rule, verdict``,
    with a null ``rule`` and the verdict ``otherwise`` where none fits.  A null
    URL or one without ``://`` has an empty host and path and fits no rule.
    Of rules for the same host and path, a block wins.  Rules with an empty
    host or a null are ignored.
    """
    rules = (
        rules.filter("host != '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", _labels("host"))
    )
    deepest = rules.agg(F.max(F.size("labels"))).first()[0] or 0
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = urls.groupBy("page_id", "host", "path").agg(F.count("*").alias("copies"))

    labels = _labels("host")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1))))
    keyed = urls.withColumn("depth", F.explode(depths)).withColumn(
        "key",
        F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("depth")), "."), F.lit(_END_OF_HOST), F.col("path")),
    ).withColumn("root", F.element_at(labels, 1))

    shares = urls.groupBy(F.element_at(labels, 1).alias("root")).agg(
        F.ceil(F.count("*") * F.lit(max(deepest, 1)) / F.lit(sweep_rows)).cast("int").alias("shares")
    )
    opened = (
        rules.withColumn("root", F.element_at("labels", 1))
        .join(shares, "root")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumn("key", F.concat(F.array_join("labels", "."), F.lit(_END_OF_HOST), F.col("path")))
    )
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict"
    )
    no_url, no_rule = F.lit(None).cast("struct<page_id:bigint,host:string,path:string,copies:bigint>"), F.lit(None)
    starts = opened.select("root", "share", "key", F.lit(0).alias("turn"), F.lit(1).alias("step"), rule.alias("rule"), no_url.alias("url"))
    ends = opened.select(
        "root", "share", F.concat("key", F.lit(_AFTER_ALL)).alias("key"), F.lit(2).alias("turn"), F.lit(-1).alias("step"),
        no_rule.alias("rule"), no_url.alias("url"),
    )
    lookups = keyed.join(shares, "root").select(
        "root",
        F.pmod(F.xxhash64("page_id", "host", "path"), F.col("shares")).cast("int").alias("share"),
        "key",
        F.lit(1).alias("turn"),
        F.lit(0).alias("step"),
        no_rule.alias("rule"),
        F.struct(
            F.col("page_id").cast("long").alias("page_id"), "host", "path", "copies"
        ).alias("url"),
    )
    in_order = Window.partitionBy("root", "share").orderBy("key", "turn")
    at_depth = Window.partitionBy("root", "share", "open").orderBy("key", "turn")
    swept = (
        starts.unionByName(lookups)
        .unionByName(ends)
        .withColumn("open", F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .filter("turn < 2")
        .withColumn("inner", F.last("rule", ignorenulls=True).over(at_depth.rowsBetween(Window.unboundedPreceding, 0)))
        .filter("turn = 1")
        .withColumn("inner", F.when(F.col("open") > 0, F.col("inner")))
    )
    judged = swept.groupBy("url.page_id", "url.host", "url.path").agg(
        F.max("inner").alias("found"), F.max("url.copies").alias("copies")
    )
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")


def filter_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the crawl rules for every page."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules_table(spark, CRAWL_RULES))
