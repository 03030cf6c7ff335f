"""Dealing large groups out to tasks, and walking groups inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A group with more than this share of all rows is joined by broadcast: there are at most 200.
HEAVY_SHARE = 1 / 200
LEAST_HEAVY = 1000
# Bits that mark ids: 8 MB.
MARKS = 1 << 26


def join_groups(rows: DataFrame, found: DataFrame, key: list[str], total: int) -> DataFrame:
    """Join rows with ``found``, which has one row for each group and the group's size as ``group_rows``.

    A join by key alone would bring a group of any size to one task.  Here the
    rows of heavy groups stay where they are and get their group's row by
    broadcast.  ``total`` is the number of ``rows``, or more.
    """
    is_heavy = F.col("group_rows") > F.lit(max(LEAST_HEAVY, total * HEAVY_SHARE))
    heavy = F.broadcast(found.filter(is_heavy).drop("group_rows"))
    light = rows.join(heavy.select(*key), key, "left_anti").join(found.filter(~is_heavy).drop("group_rows"), key)
    return rows.join(heavy, key).unionByName(light)


def without_most_strangers(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Drop most rows whose ``column`` is not among ``ids``, before anything is shuffled.

    A join by id still has to follow: ids are marked by hash in a bitmap of
    ``MARKS`` bits, so a few strangers stay.  The bitmap is broadcast; its size
    (8 MB at most) does not depend on the data.  With very many ids more
    strangers stay, which costs time but never a row that is wanted.
    """
    spot = "pmod(xxhash64({}), {}L)"
    spots = ids.select(F.expr(spot.format(ids.columns[0], MARKS)).alias("_spot"))
    # Numbers move to their bucket, not half-filled bitmaps of every task.
    dealt = spots.withColumn("_bucket", F.bitmap_bucket_number("_spot")).repartition("_bucket")
    marks = dealt.groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_marks"))
    own = rows.withColumn("_spot", F.expr(spot.format(column, MARKS)))
    place = F.bitmap_bit_position("_spot")
    byte = F.conv(F.hex(F.substring("_marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return own.join(F.broadcast(marks), (F.bitmap_bucket_number("_spot") == F.col("_bucket")) & marked, "left_semi").drop("_spot")


def meet(df: DataFrame, group: str, member: str, weight: Column, capacity: int, total: int) -> DataFrame:
    """Repeat rows so that any two rows of a group meet in one bounded unit of work.

    A group whose weights sum to at most ``capacity`` is one unit.  A heavier
    group is cut into tiles by a hash of ``member``; every pair of tiles is a
    unit, so no task has to hold the whole group.  Adds ``unit`` (string),
    ``tile`` (the row's tile) and ``cross`` (whether the unit joins two
    different tiles, in which case only pairs across them are its work).
    Groups of a single row are dropped: there is nothing to compare.
    ``total`` is the number of rows of ``df``, or more.
    """
    sizes = df.groupBy(group).agg(F.sum(weight).alias("_weight"), F.count("*").alias("group_rows")).filter("group_rows > 1")
    tiles = F.greatest(F.lit(1), F.ceil(F.col("_weight") / F.lit(capacity))).cast("int")
    return (
        join_groups(df, sizes.select(group, tiles.alias("_tiles"), "group_rows"), [group], total)
        .withColumn("tile", F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumn("cross", F.col("tile") != F.col("_other"))
        .withColumn(
            "unit", F.concat_ws(":", group, F.least("tile", "_other"), F.greatest("tile", "_other"))
        )
        .drop("_tiles", "_other")
    )


def by_unit(df: DataFrame) -> DataFrame:
    """Bring the rows of each unit together and in sequence, ready for :func:`groups`."""
    return df.repartition("unit").sortWithinPartitions("unit")


def groups(batches: Iterator[pd.DataFrame], key: str = "unit") -> Iterator[pd.DataFrame]:
    """Frames of one key each from batches sorted by ``key``; a group may span batches."""
    open_parts: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.iloc[start:end]
            if open_parts and open_parts[0][key].iat[0] != keys[start]:
                yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]
                open_parts = []
            open_parts.append(part)
    if open_parts:
        yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]
