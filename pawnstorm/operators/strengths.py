"""Bradley-Terry strengths by minorization-maximization, as DataFrame rounds.

For players with strengths ``p`` the chance that ``i`` beats ``j`` is
``p_i / (p_i + p_j)``; a draw counts as half a win for each.  Every player
also gets one win and one loss against a virtual player of fixed strength 1,
which makes the maximiser unique and needs no normalisation.  The update

    p_i <- W_i / (sum over i's games of 1 / (p_i + p_opponent) + 2 / (p_i + 1))

with ``W_i`` the wins of ``i`` (virtual win included) increases the
likelihood at every round (Hunter, 2004, "MM algorithms for generalized
Bradley-Terry models").  Games are first reduced to one row per pair of
players, so a round costs one pass over distinct pairs.  Tables of players are
joined by merging, because broadcasting them would send them to the driver in
every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.session import RoundTables

def bradley_terry(results: DataFrame, tol: float = 1e-11, max_cycles: int = 10000) -> DataFrame:
    """``results``: ``white, black, score`` (White's score 1, 0.5 or 0).

    Returns ``player, strength, games``.  The plain update converges
    linearly and slowly, so rounds are accelerated with SQUAREM (Varadhan and
    Roland, 2008): two updates, an extrapolation along their differences in
    log-strength space, and a stabilising update.  Stops when one plain update
    changes no strength by more than the relative ``tol``.
    """
    rounds = RoundTables(results.sparkSession, "strengths")
    results = rounds.save(results, pinned=True)
    g = results.filter(F.col("white") != F.col("black"))
    pairs = (
        g.select(
            F.least("white", "black").alias("a"),
            F.greatest("white", "black").alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = rounds.save(pairs, pinned=True)
    per_player = (
        g.select(F.col("white").alias("player"), F.col("score").alias("w"))
        .unionByName(g.select(F.col("black").alias("player"), (F.lit(1.0) - F.col("score")).alias("w")))
        .groupBy("player")
        .agg(F.sum("w").alias("wins"), F.count(F.lit(1)).alias("games"))
    )
    everyone = (
        results.select(F.col("white").alias("player"))
        .unionByName(results.select(F.col("black").alias("player")))
        .distinct()
        .join(per_player, "player", "left")
        .select(
            "player",
            (F.coalesce("wins", F.lit(0.0)) + F.lit(1.0)).alias("wins"),
            F.coalesce("games", F.lit(0)).alias("games"),
        )
    )
    x0 = rounds.save(everyone.withColumn("p", F.lit(1.0)))
    for _ in range(max_cycles):
        x1 = rounds.save(_mm_step(pairs, x0, keep="p0"))
        x2 = _mm_step(pairs, x1, keep="p1")
        logs = rounds.save(
            x2.select("player", "wins", "games", "p1", F.log("p0").alias("l0"), F.log("p1").alias("l1"), F.log("p").alias("l2"))
            .withColumn("r", F.col("l1") - F.col("l0"))
            .withColumn("v", F.col("l2") - F.lit(2.0) * F.col("l1") + F.col("l0"))
        )
        stats = logs.agg(
            F.sum(F.col("r") * F.col("r")).alias("rr"),
            F.sum(F.col("v") * F.col("v")).alias("vv"),
            F.max(F.abs(F.exp("r") - F.lit(1.0))).alias("change"),
        ).first()
        if stats.change is None or stats.change < tol:
            return logs.select("player", F.col("p1").alias("strength"), "games")
        alpha = -((stats.rr / stats.vv) ** 0.5) if stats.vv and stats.vv > 0 else -1.0
        alpha = min(alpha, -1.0)
        jump = F.col("l0") - F.lit(2.0 * alpha) * F.col("r") + F.lit(alpha * alpha) * F.col("v")
        extrapolated = logs.select("player", "wins", "games", F.exp(jump).alias("p"))
        x0 = rounds.save(_mm_step(pairs, extrapolated))
    raise RuntimeError(f"strengths have not converged after {max_cycles} cycles")


def _mm_step(pairs: DataFrame, strengths: DataFrame, keep: str | None = None) -> DataFrame:
    """One minorization-maximization update of every strength (lazy).

    The strength before it stays in the column ``keep``, if one is named.
    """
    pa = strengths.select(F.col("player").alias("a"), F.col("p").alias("pa"))
    pb = strengths.select(F.col("player").alias("b"), F.col("p").alias("pb"))
    terms = pairs.join(pa.hint("merge"), "a").join(pb.hint("merge"), "b").select("a", "b", (F.col("n") / (F.col("pa") + F.col("pb"))).alias("t"))
    denom = (
        terms.select(F.col("a").alias("player"), "t")
        .unionByName(terms.select(F.col("b").alias("player"), "t"))
        .groupBy("player")
        .agg(F.sum("t").alias("t"))
    )
    before = [c for c in strengths.columns if c != "p"] + ([F.col("p").alias(keep)] if keep else [])
    return strengths.join(denom.hint("merge"), "player", "left").select(
        *before, (F.col("wins") / (F.coalesce("t", F.lit(0.0)) + F.lit(2.0) / (F.col("p") + F.lit(1.0)))).alias("p")
    )
