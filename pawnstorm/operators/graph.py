"""Iterative graph computations over accounts, as DataFrame loops.

Each round is a join of the edge list with the current vertex values and an
aggregation by vertex.  A round's vertex table is written to the shared
checkpoint folder and read back (:class:`pawnstorm.session.RoundTables`),
which cuts the lineage: plans stay small and a lost executor recomputes at
most the current round.  Only scalars (a count of changed labels, norms of
rank differences) come back to the driver: tables of vertices are joined by
merging, because broadcasting them would send them there in every round.

The edge list is distinct pairs, aggregated before the loop, so a very active
account contributes one edge per opponent rather than one per game; joins on a
hot account rely on adaptive execution to split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.session import RoundTables


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 100000) -> DataFrame:
    """Smallest vertex name of each vertex's component, by min-label propagation.

    ``edges`` has string columns ``src`` and ``dst``; the graph is undirected.
    Returns ``vertex, component``.  Stops when no label changes, which takes
    as many rounds as the longest shortest path; the round limit is only a
    guard and is never reached on a finite graph.
    """
    rounds = RoundTables(spark, "components")
    und = rounds.save(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct(),
        pinned=True,
    )
    vertices = edges.select(F.col("src").alias("vertex")).unionByName(edges.select(F.col("dst").alias("vertex"))).distinct()
    labels = rounds.save(vertices.select("vertex", F.col("vertex").alias("label"), F.lit(True).alias("changed")))
    for _ in range(max_rounds):
        active = labels.filter("changed")
        offers = und.join(active, und["src"] == active["vertex"]).select(F.col("dst").alias("vertex"), F.col("label").alias("offer"))
        best = offers.groupBy("vertex").agg(F.min("offer").alias("offer"))
        new = labels.join(best, "vertex", "left").select(
            "vertex",
            F.least("label", "offer").alias("label"),
            (F.col("offer").isNotNull() & (F.col("offer") < F.col("label"))).alias("changed"),
        )
        labels = rounds.save(new)
        if labels.filter("changed").isEmpty():
            return labels.select("vertex", F.col("label").alias("component"))
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    vertices: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_cycles: int = 100000,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges``: ``src, dst, weight`` (parallel edges already summed);
    ``vertices``: ``vertex`` (every vertex, including those without edges).
    A vertex without out-edges spreads its rank uniformly.  The power
    iteration is accelerated with SQUAREM (two steps, an extrapolation along
    their differences, one stabilising step per cycle); the extrapolation
    keeps the ranks summing to one.  Stops when one plain step changes the
    rank vector by less than ``tol`` in L1 norm.
    """
    rounds = RoundTables(spark, "pagerank")
    n = vertices.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = rounds.save(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")), pinned=True)
    has_out = out_w.select(F.col("src").alias("vertex"), F.lit(True).alias("has_out"))
    base = rounds.save(
        vertices.join(has_out, "vertex", "left").select("vertex", F.coalesce("has_out", F.lit(False)).alias("has_out")),
        pinned=True,
    )

    x0 = rounds.save(base.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(max_cycles):
        x1 = rounds.save(_pagerank_step(x0, trans, damping, n, keep="r0"))
        x2 = _pagerank_step(x1, trans, damping, n, keep="r1")
        joined = x2.withColumn("d1", F.col("r1") - F.col("r0")).withColumn(
            "d2", F.col("rank") - F.lit(2.0) * F.col("r1") + F.col("r0")
        )
        stats_tbl = rounds.save(joined)
        stats = stats_tbl.agg(
            F.sum(F.col("d1") * F.col("d1")).alias("rr"),
            F.sum(F.col("d2") * F.col("d2")).alias("vv"),
            F.sum(F.abs("d1")).alias("l1"),
        ).first()
        if stats.l1 is None or stats.l1 < tol:
            return stats_tbl.select("vertex", F.col("r1").alias("rank"))
        alpha = -((stats.rr / stats.vv) ** 0.5) if stats.vv and stats.vv > 0 else -1.0
        alpha = min(alpha, -1.0)
        jumped = stats_tbl.select(
            "vertex",
            "has_out",
            (F.col("r0") - F.lit(2.0 * alpha) * F.col("d1") + F.lit(alpha * alpha) * F.col("d2")).alias("rank"),
        )
        x0 = rounds.save(_pagerank_step(jumped, trans, damping, n))
    raise RuntimeError(f"ranks have not converged after {max_cycles} cycles")


def _pagerank_step(ranks: DataFrame, trans: DataFrame, damping: float, n: int, keep: str | None = None) -> DataFrame:
    """One power-iteration step (lazy): teleport, follow weighted edges, spread dangling rank.

    The rank held by vertices without out-edges is a scalar subquery, so it
    is computed once per step and attached to every vertex without a join.
    The rank before the step stays in the column ``keep``, if one is named.
    """
    dangling = ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).scalar()
    inflow = (
        trans.join(ranks.select(F.col("vertex").alias("src"), F.col("rank").alias("_r")).hint("merge"), "src")
        .groupBy(F.col("dst").alias("vertex"))
        .agg(F.sum(F.col("_r") * F.col("p")).alias("_in"))
    )
    spread = F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))
    before = [c for c in ranks.columns if c != "rank"] + ([F.col("rank").alias(keep)] if keep else [])
    return ranks.join(inflow.hint("merge"), "vertex", "left").select(
        *before, (F.lit((1.0 - damping) / n) + spread).alias("rank")
    )
