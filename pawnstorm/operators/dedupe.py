"""Choosing one copy of each game.

Monthly dumps repeat rows (exact copies within a dump) and republish games in
later dumps.  Reports count each game once, using the copy from the latest
dump.  Copies agreeing in key and dump month are identical, so any of them may
be kept.

The choice is a ``row_number() = 1`` filter over a window partitioned by the
game key.  Spark plans this as a partial per-partition group limit before the
shuffle and a final one after it, so repeats inside a map task are dropped
before they are shuffled; the shuffle leaves the result hash-partitioned by the
key, which later per-game windows reuse without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_copy_rank"


def latest_copy(df: DataFrame, key: str | Sequence[str] = "Site", order: str = "dump_month") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_facts(games: DataFrame, *facts: str | Column) -> DataFrame:
    """Deduplicated games reduced to ``Site``, ``dump_month`` and ``facts``, each computed before the shuffle.

    Reports that need only a flag or a count of the movetext state it as a
    fact, so no movetext is shuffled.
    """
    return latest_copy(games.select("Site", "dump_month", *facts), "Site", "dump_month")


def latest_games(games: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated games by ``Site`` keeping the latest dump; optionally projected first.

    Projecting before the shuffle keeps wide columns such as ``Moves`` out of
    the exchange when a report does not need them.
    """
    if columns is not None:
        cols = list(dict.fromkeys(["Site", "dump_month", *columns]))
        games = games.select(*cols)
    return latest_copy(games, "Site", "dump_month")
