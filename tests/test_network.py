"""Graph jobs against brute-force versions on small games built here.

The games are made up for the test: a few accounts in two separate groups, a
self-pairing, a draw, an unfinished game and a repeated row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pawnstorm.operators import graph, strengths
from pawnstorm.plans import network
from pawnstorm.sources.dumps import GAMES_SCHEMA

ROWS = [
    # Site, dump_month, White, Black, Result
    ("s1", "2020-01", "ann", "bob", "1-0"),
    ("s2", "2020-01", "bob", "cid", "0-1"),
    ("s3", "2020-02", "cid", "ann", "1/2-1/2"),
    ("s4", "2020-02", "ann", "cid", "1-0"),
    ("s5", "2020-03", "dan", "eve", "0-1"),
    ("s6", "2020-03", "eve", "dan", "1-0"),
    ("s7", "2020-03", "dan", "eve", "*"),
    ("s8", "2020-04", "fay", "fay", "1-0"),
    ("s1", "2020-01", "ann", "bob", "1-0"),
    ("s2", "2020-05", "bob", "cid", "1-0"),
    ("s9", "2020-05", "bob", "ann", "1-0"),
]


@pytest.fixture(scope="module")
def games(spark):
    full = []
    for site, month, white, black, result in ROWS:
        row = {f.name: None for f in GAMES_SCHEMA.fields}
        row.update(Site=site, dump_month=month, White=white, Black=black, Result=result)
        full.append(tuple(row[f.name] for f in GAMES_SCHEMA.fields))
    return spark.createDataFrame(full, GAMES_SCHEMA)


def _latest() -> pd.DataFrame:
    df = pd.DataFrame(ROWS, columns=["Site", "dump_month", "White", "Black", "Result"])
    return df.sort_values("dump_month").groupby("Site").tail(1)


def test_components(games):
    got = network.opponent_components_frame(games).toPandas().set_index("username")
    expected = {"ann": ("ann", 3), "bob": ("ann", 3), "cid": ("ann", 3), "dan": ("dan", 2), "eve": ("dan", 2),
                "fay": ("fay", 1)}
    assert {u: (r["component"], r["size"]) for u, r in got.iterrows()} == expected


def test_pagerank_matches_power_iteration(games):
    got = network.win_pagerank_frame(games).toPandas().set_index("username")
    g = _latest()
    names = sorted(set(g.White) | set(g.Black))
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for _, r in g.iterrows():
        if r.Result == "1-0":
            w[idx[r.Black], idx[r.White]] += 1
        elif r.Result == "0-1":
            w[idx[r.White], idx[r.Black]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(10000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += rank[i] * w[i] / out[i]
            else:
                flow += rank[i] / n
        new = 0.15 / n + 0.85 * flow
        if np.abs(new - rank).sum() < 1e-15:
            break
        rank = new
    for name in names:
        assert got.loc[name, "rank"] == pytest.approx(rank[idx[name]], abs=1e-9)
        assert got.loc[name, "wins"] == int(w[:, idx[name]].sum())
    assert got["rank"].sum() == pytest.approx(1.0, abs=1e-9)


def _bt_loglik(p: np.ndarray, games_list, idx) -> float:
    ll = 0.0
    for white, black, s in games_list:
        a, b = p[idx[white]], p[idx[black]]
        ll += s * np.log(a / (a + b)) + (1 - s) * np.log(b / (a + b))
    ll += np.sum(np.log(p / (p + 1)) + np.log(1 / (p + 1)))
    return ll


def test_bradley_terry_maximises_likelihood(games):
    got = network.strengths_frame(games).toPandas().set_index("username")
    g = _latest()
    g = g[g.Result != "*"]
    score = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}
    games_list = [(r.White, r.Black, score[r.Result]) for _, r in g.iterrows()]
    names = sorted(set(g.White) | set(g.Black))
    idx = {n: i for i, n in enumerate(names)}
    p = np.array([got.loc[n, "strength"] for n in names])
    best = _bt_loglik(p, games_list, idx)
    # Any small move of one strength lowers the likelihood: the result is the maximiser.
    for i in range(len(names)):
        for f in (1.001, 0.999):
            q = p.copy()
            q[i] *= f
            assert _bt_loglik(q, games_list, idx) < best
    # Gradient in log-strength space vanishes at the maximiser.
    for i, name in enumerate(names):
        grad = 0.0
        for white, black, s in games_list:
            a, b = p[idx[white]], p[idx[black]]
            if white == black:
                continue
            if white == name:
                grad += s - a / (a + b)
            if black == name:
                grad += (1 - s) - b / (a + b)
        grad += 1 - 2 * p[i] / (p[i] + 1)
        assert abs(grad) < 1e-8
    assert got.loc["fay", "games"] == 0


def test_no_update_broadcasts_its_vertices(spark, capsys):
    ranks = spark.range(1).selectExpr("'a' AS vertex", "true AS has_out", "0.5D AS rank")
    trans = spark.range(1).selectExpr("'a' AS src", "'b' AS dst", "1D AS p")
    graph._pagerank_step(ranks, trans, 0.85, 2).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_no_update_broadcasts_its_players(spark, capsys):
    players = spark.range(1).selectExpr("'a' AS player", "1D AS wins", "1L AS games", "1D AS p")
    pairs = spark.range(1).selectExpr("'a' AS a", "'b' AS b", "1L AS n")
    strengths._mm_step(pairs, players).explain()
    assert "Broadcast" not in capsys.readouterr().out
