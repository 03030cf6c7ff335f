"""Approximate reports against exact computations within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pawnstorm.operators.plies import clock_plies, eval_plies
from pawnstorm.plans import approx, blunders
from pawnstorm.plans.accuracy import thinking_plies
from pawnstorm.sources.dumps import read_games
from tests.conftest import assert_same, duck


def test_distinct_players_within_five_percent(spark, sf001):
    got = approx.approx_distinct_players_per_month(spark, sf001).toPandas().set_index("month")
    exact = duck(sf001, """
        WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY Site ORDER BY dump_month DESC) = 1),
        s AS (SELECT replace(substr(UTCDate, 1, 7), '.', '-') AS month, Site, unnest([White, Black]) AS u FROM latest)
        SELECT month, count(DISTINCT u) AS players, count(DISTINCT Site) AS games FROM s GROUP BY month""").set_index("month")
    assert set(got.index) == set(exact.index)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined["games"] == joined["games_exact"]).all()
    assert ((joined["players"] - joined["players_exact"]).abs() <= 0.05 * joined["players_exact"]).all()


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, got, side="left")
    hi = np.searchsorted(s, got, side="right") - 1
    target = q * n
    return hi >= lo and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_think_time_quantiles_within_rank_error(spark, sf001):
    games = read_games(spark, sf001)
    got = approx.think_time_quantiles(clock_plies(games)).toPandas()
    plies = clock_plies(games).filter("time_spent >= 0 AND player_elo IS NOT NULL")
    from pawnstorm.functions.ratings import rating_level
    from pawnstorm.functions.timecontrol import speed
    raw = plies.select(speed("TimeControl").alias("speed"), rating_level("player_elo").alias("level"), "time_spent").toPandas()
    for _, row in got.iterrows():
        vals = raw[(raw.speed == row.speed) & (raw.level == row.level)].time_spent.to_numpy()
        assert row.plies == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, row[col], q), (row.speed, row.level, col)


def test_accuracy_quantiles_within_rank_error(spark, sf001):
    games = read_games(spark, sf001)
    got = approx.accuracy_quantiles(eval_plies(games)).toPandas()
    from pawnstorm.functions.ratings import rating_level
    raw = (
        thinking_plies(eval_plies(games))
        .filter("accuracy IS NOT NULL")
        .selectExpr("int(substring(dump_month, 1, 4)) AS year", "player_elo", "accuracy")
        .withColumn("elo_band", rating_level("player_elo", "range"))
        .toPandas()
    )
    for _, row in got.iterrows():
        vals = raw[(raw.year == row.year) & (raw.elo_band == row.elo_band)].accuracy.to_numpy()
        assert row.plies == len(vals)
        assert _rank_ok(vals, row.p10, 0.1) and _rank_ok(vals, row.p50, 0.5)


def test_top_openings_keeps_every_frequent_opening(spark, sf001):
    got = approx.approx_top_openings(spark, sf001).toPandas()
    exact = duck(sf001, """
        WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY Site ORDER BY dump_month DESC) = 1),
        c AS (SELECT CAST(substr(UTCDate, 1, 4) AS INTEGER) AS year, Opening AS opening, count(*) AS games FROM latest GROUP BY ALL)
        SELECT year, opening, games, games / sum(games) OVER (PARTITION BY year) * 100 AS share FROM c""")
    must = exact[exact.share >= 1.0][["year", "opening", "games"]]
    never = exact[exact.share < 0.5]
    merged = must.merge(got, on=["year", "opening"], how="left", suffixes=("", "_got"))
    assert merged.games_got.notna().all()
    assert (merged.games == merged.games_got).all()
    assert never.merge(got, on=["year", "opening"]).empty


def test_full_sample_equals_exact_blunder_report(spark, odd):
    full = approx.sampled_blunder_rates(spark, odd, fraction=1.0).toPandas()
    exact = blunders.blunder_rates_by_year(spark, odd).toPandas()
    renamed = full.rename(columns={"SampledGames": "TotalGames", "SampledBlunders": "TotalBlunders"})[exact.columns]
    assert_same(renamed, exact, ["Date", "PlayerElo", "TimeControlLevel"])


def test_sample_is_consistent_across_copies(spark, odd):
    from pyspark.sql import functions as F

    g = read_games(spark, odd).withColumn("in", approx.in_sample(0.3))
    per_site = g.groupBy("Site").agg(F.countDistinct("in").alias("n")).filter("n > 1").count()
    assert per_site == 0
    share = g.agg(F.avg(F.col("in").cast("double"))).first()[0]
    assert 0.2 < share < 0.4
