"""Joining games with tables of accounts by username.

One account can play a tenth of all games, so a join by name alone would bring
all of its games to one task.  Games are dealt into shares by their ``Site``, and
each row of the much smaller table of accounts gets a copy for every share.
The copies are never broadcast: Spark judges their size by the file of accounts,
which is compressed and has each account once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 16


def match_names(games: DataFrame, side: str, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Join ``games`` with ``accounts`` where the column ``side`` equals ``username``.

    Other columns of ``accounts`` are added to those of ``games``.
    """
    dealt = games.withColumn("_share", F.pmod(F.xxhash64("Site"), F.lit(SHARES)).cast("int"))
    copies = accounts.withColumnRenamed("username", side).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    )
    return dealt.join(copies.hint("merge"), [side, "_share"], how).drop("_share")
