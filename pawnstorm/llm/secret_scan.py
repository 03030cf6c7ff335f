"""Find credentials in texts, as spans of code points.

Three kinds are reported wherever they stand: values assigned to a name like
``password`` or ``api_key``, access identifiers, and long hexadecimal strings.

Many credentials come in parts that mean little alone: an identifier, a secret
of random characters, and the address of the service.  Such weak parts are
reported only when a complementary part stands in their scope: the part's own
interval and ``SCOPE`` characters on each side.  The parts of a text are joined
by a sweep over their sorted intervals in both directions, which remembers only
the nearest complement and never forms pairs.

Everything is a column expression over one row, so the scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Name, separator and value of an assigned secret; the value is group 2.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 8
# An access identifier has 16 characters or more, a hexadecimal secret 32.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Parts of a credential that are only reported beside another: a mixed string of
# 40 characters, and the address of a service.
SECRET_PART = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
# The same for keys of other lengths, padded or in the URL-safe alphabet (group 1).
# Paths of addresses are full of such strings, so hosts and paths are passed over;
# a key between :// and @ counts.
_KEY = "A-Za-z0-9+/_-"
_MIXED = f"(?<![{_KEY}])(?=[{_KEY}]*[0-9])(?=[{_KEY}]*[A-Z])(?=[{_KEY}]*[a-z])"
KEY_PART = (
    r"://(?![A-Za-z0-9._~:%+-]*@)[A-Za-z0-9._~:/@%-]+|@[A-Za-z0-9.-]+[:/][A-Za-z0-9._~:/%-]*"
    f"|{_MIXED}[A-Za-z0-9+/]{{40}}(?![={_KEY}])|({_MIXED}[{_KEY}]{{24,}}+={{0,2}})"
)
ENDPOINT_PART = r"(?:https?|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~:/@%-]+"
# Characters between a part and its complement.
SCOPE = 400

KINDS = ["assign", "access", "hex", "part_secret", "part_endpoint"]
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: str, pattern: str, kind: int, value: int = 0, least: int = 0) -> Column:
    """Every match as (start, kind, end), from the lengths of matches and of what lies between.

    Matches whose group ``value`` is shorter than ``least`` are dropped after
    matching, so they still use up the text they cover.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value)), F.length).alias("value"),
    )

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + x["match"]).alias("end"))
        hit = F.when(x["value"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + x["match"]).alias("at"), hit.alias("spans"))

    nothing = F.array().cast(_SPANS)
    walked = F.aggregate(
        F.slice(pieces, F.lit(1), F.size(found)),
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        step,
        lambda done: done["spans"],
    )
    return F.when(F.size(found) > 0, walked).otherwise(nothing)


def _sweep(items: Column, edge: Callable[[Column, Column], Column], gap: Callable[[Column, Column], Column]) -> Column:
    """Weak parts among ``items`` whose ``gap`` to the complements passed so far is within the scope.

    ``edge`` carries on the position at which the nearest complement ends, from
    the one before (null at first) and the next complement.
    """

    def step(done: Column, x: Column) -> Column:
        span = F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))
        near = x["weak"] & (gap(x, done["edge"]) <= SCOPE)
        return F.struct(
            F.when(x["weak"], done["edge"]).otherwise(edge(done["edge"], x)).alias("edge"),
            F.when(near, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(None).cast("int").alias("edge"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(items, start, step, lambda done: done["spans"])


def _beside(parts: str, complements: Column) -> Column:
    """Parts with one of ``complements`` in their scope."""

    def marked(spans_found: Column, weak: bool) -> Column:
        return F.transform(spans_found, lambda s: F.struct(s["start"], s["end"], s["kind"], F.lit(weak).alias("weak")))

    items = F.array_sort(F.concat(marked(F.col(parts), True), marked(complements, False)))
    before = _sweep(items, lambda edge, x: F.greatest(edge, x["end"]), lambda x, edge: x["start"] - edge)
    behind = _sweep(F.reverse(items), lambda edge, x: F.least(edge, x["start"]), lambda x, edge: edge - x["end"])
    return F.when((F.size(parts) > 0) & (F.size(complements) > 0), F.array_union(before, behind)).otherwise(
        F.array().cast(_SPANS)
    )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans``: sorted arrays of (start, kind, end).

    ``kind`` is a position in ``KINDS``; offsets count code points and ends are
    exclusive.  ``base_spans`` has the credentials that stand for themselves,
    ``secret_spans`` also the linked parts.  A null or empty text has none.
    Columns of the same names are replaced; all others pass through.
    """
    text = documents.withColumn("_text", F.coalesce("text", F.lit("")))
    found = text.withColumns(
        {
            "_assign": spans("_text", ASSIGNED, 0, 2, ASSIGNED_LENGTH),
            "_access": spans("_text", ACCESS, 1),
            "_hex": spans("_text", HEX, 2),
            "_secret": F.concat(spans("_text", SECRET_PART, 3), spans("_text", KEY_PART, 3, 1, 1)),
            "_endpoint": F.when(F.contains("_text", F.lit("://")), spans("_text", ENDPOINT_PART, 4)).otherwise(
                F.array().cast(_SPANS)
            ),
        }
    )
    linked = found.withColumns(
        {
            "_secrets": _beside("_secret", F.concat("_access", "_endpoint")),
            "_endpoints": _beside("_endpoint", F.concat("_assign", "_access", "_hex", "_secret")),
        }
    )
    base = F.array_sort(F.concat("_assign", "_access", "_hex"))
    return linked.withColumns(
        {"base_spans": base, "secret_spans": F.array_sort(F.concat("_assign", "_access", "_hex", "_secrets", "_endpoints"))}
    ).drop("_text", "_assign", "_access", "_hex", "_secret", "_endpoint", "_secrets", "_endpoints")


def written(spans_column: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans_column, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ","
    )


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every reported span of ``text`` by ``mask``; overlapping spans are masked once."""
    scanned = scan_secrets(documents)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring("text", done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        masked = F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), masked.alias("text"))

    clean = F.aggregate(
        "secret_spans", start, step, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text")))
    )
    return scanned.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))).select(
        *documents.columns
    )


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the base spans, and all spans."""
    scanned = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(written("base_spans").cast("binary"), 256).alias("base_sha256"),
        written("secret_spans").alias("spans"),
    )
