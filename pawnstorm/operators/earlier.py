"""Sums over everything that happened before, for keys of any size.

A window by account alone would bring all games of a busy bot to one task.  So
time is cut into spells.  Within a spell of a key, a window adds up what came
before; whole earlier spells are summed first and added as one number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPELL_SECONDS = 6 * 3600


def with_earlier(
    rows: DataFrame, keys: Sequence[str], sums: dict[str, Column], latest: dict[str, Column], at: str = "at"
) -> DataFrame:
    """Add aggregates over rows of the same ``keys`` with a strictly smaller ``at`` (in seconds).

    ``sums`` are added up (0 without earlier rows), and of ``latest`` the
    greatest value is taken (null without).  Rows at the same time do not see
    each other.
    """
    rows = rows.withColumn("_spell", F.floor(F.col(at) / SPELL_SECONDS))
    inside = Window.partitionBy(*keys, "_spell").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys).orderBy("_spell").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_spell").agg(
        *[F.sum(c).alias(f"_{n}") for n, c in sums.items()], *[F.max(c).alias(f"_{n}") for n, c in latest.items()]
    )
    before = totals.select(
        *keys, "_spell", *[F.sum(f"_{n}").over(whole).alias(f"_{n}") for n in sums], *[F.max(f"_{n}").over(whole).alias(f"_{n}") for n in latest]
    )
    found = rows.withColumns({n: F.sum(c).over(inside) for n, c in sums.items()} | {n: F.max(c).over(inside) for n, c in latest.items()})
    zero = F.lit(0)
    return (
        found.join(before, [*keys, "_spell"])
        .withColumns({n: F.coalesce(n, zero) + F.coalesce(f"_{n}", zero) for n in sums} | {n: F.coalesce(n, f"_{n}") for n in latest})
        .drop("_spell", *[f"_{n}" for n in [*sums, *latest]])
    )
