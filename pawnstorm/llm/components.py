"""Connected components of an undirected graph, by alternating star contraction.

A round links every vertex's larger neighbours to its smallest one, then every
vertex and its smaller neighbours to the smallest of those.  The number of
rounds grows with the logarithm of a component's size, not with its diameter.
A vertex with very many neighbours is not gathered in one task.
Before the first round, each task replaces its share of the edges by links to the
smallest id that they reach, which leaves little for the rounds to do.
Each round's edges are written to the shared checkpoint folder and read back,
so a lost executor repeats at most one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.grouping import join_groups
from pawnstorm.session import RoundTables


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("group_rows"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    return (
        join_groups(both, _least(both), ["high"], 2 * total)
        .filter(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
    )


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    least = _least(edges)
    moved = join_groups(edges, least, ["high"], total).filter(F.col("low") != F.col("least"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
        least.select("high", F.col("least").alias("low"))
    )


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ``a`` and ``b``, and the smallest id that each reaches by the edges a-b."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return ids, ids[root]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [(batch["high"].to_numpy(), batch["low"].to_numpy()) for batch in batches]
    if parts:
        ids, least = least_reachable(*map(np.concatenate, zip(*parts)))
        yield pd.DataFrame({"high": ids, "low": least})[ids != least]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each id that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; loops, repeats and rows
    with a null are ignored.  Returns ``id, component_id`` with one row for
    each id that has an edge to another.
    """
    rounds = RoundTables(spark, "components")

    def saved(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = rounds.save(df.distinct())
        state = table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    given = rounds.save(
        edges.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )
    table, state = saved(given.mapInPandas(_contract, "high long, low long"))
    while state[0]:
        # Saved between its halves, a round has two short plans instead of one that repeats the first half.
        table, after = saved(_small_star(rounds.save(_large_star(table, state[0]).distinct()), state[0]))
        if after == state:
            break
        state = after
    return table.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
