"""Levels over the years, survival until a blunder and the effect of thinking, against plain loops."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawnstorm.operators.plies import eval_plies, latest_eval_games
from pawnstorm.plans import progress
from pawnstorm.plans.accuracy import thinking_plies
from pawnstorm.sources.dumps import read_games


def test_levels_a_year_later(spark, odd):
    games = read_games(spark, odd)
    latest = {}
    for g in sorted(games.drop("Moves").collect(), key=lambda g: g.dump_month):
        latest[g.Site] = g
    last = defaultdict(dict)
    for g in sorted(latest.values(), key=lambda g: (g.UTCDate, g.UTCTime, g.Site)):
        for name, elo in ((g.White, g.WhiteElo), (g.Black, g.BlackElo)):
            if elo is not None:
                last[name][int(g.UTCDate[:4])] = "Beginner" if elo < 1400 else "Intermediate" if elo < 2000 else "Expert"
    final = max(y for years in last.values() for y in years)
    moves = Counter((y, level, years.get(y + 1, "inactive")) for years in last.values() for y, level in years.items() if y < final)
    found = {(r.year, r.level, r.next_level): r for r in progress.level_transitions(games).collect()}
    assert {k: r.accounts for k, r in found.items()} == moves
    shares = Counter()
    for (year, level, _), r in found.items():
        shares[year, level] += r.share
    assert all(s == pytest.approx(100) for s in shares.values())


def _survival(sides):
    """Level to rows (n, at risk, blunders, survival) from lists of blunder flags."""
    rows = {}
    for level, own in sides.items():
        stays = 1.0
        for n in range(max(map(len, own))):
            risk = [s for s in own if len(s) > n and not any(s[:n])]
            if risk:
                blunders = sum(s[n] for s in risk)
                stays *= 1 - blunders / len(risk)
                rows[level, n + 1] = (len(risk), blunders, pytest.approx(stays, abs=1e-12))
    return rows


def test_survival_of_a_worked_example(spark):
    """Made-up games of one beginner against one expert."""
    def piece(number, mark):
        return f"{number} e4{mark} {{ [%eval 0.1] }}"

    texts = ["??,,,??", ",??,,??", ",,", "??,??,,"]
    rows = [
        (f"s{i}", "2020-01", "2020.01.01", "00:00:00", 1000, 2500, " ".join(piece(f"{j // 2 + 1}.", m) for j, m in enumerate(t.split(","))) + " 1-0")
        for i, t in enumerate(texts)
    ]
    games = spark.createDataFrame(rows, "Site string, dump_month string, UTCDate string, UTCTime string, WhiteElo int, BlackElo int, Moves string")
    games = games.withColumn("TimeControl", F.lit("60+0"))
    found = {(r.level, r.n): tuple(r)[2:] for r in progress.survival_until_blunder(games).collect()}
    assert found == {
        ("beginner", 1): (4, 2, pytest.approx(0.5)), ("beginner", 2): (2, 0, pytest.approx(0.5)),
        ("expert", 1): (4, 2, pytest.approx(0.5)), ("expert", 2): (1, 1, pytest.approx(0.0)),
    }


def test_survival_equals_a_plain_loop(spark, odd):
    games = read_games(spark, odd)
    sides = defaultdict(list)
    for g in latest_eval_games(games).collect():
        for turn, elo in ((0, g.WhiteElo), (1, g.BlackElo)):
            flags = ["??" in p for i, p in enumerate(g.Moves.split("}")) if i % 2 == turn and "%eval" in p]
            if elo is not None and flags:
                sides["beginner" if elo < 1400 else "intermediate" if elo < 2000 else "expert"].append(flags)
    found = {(r.level, r.n): tuple(r)[2:] for r in progress.survival_until_blunder(games).collect()}
    assert found == _survival(sides)


def test_slopes_equal_least_squares(spark, odd):
    plies = thinking_plies(eval_plies(read_games(spark, odd), perspective="mover"))
    plies = plies.withColumn("elo_band", F.lit("all")).select("game_id", "player", "elo_band", "time_spent", "accuracy").cache()
    frame = plies.toPandas().dropna()
    x, y, side = frame.time_spent.astype(float), frame.accuracy, [frame.game_id, frame.player]
    own_x, own_y = x - x.groupby(side).transform("mean"), y - y.groupby(side).transform("mean")
    (found,) = progress.thinking_slopes(plies).collect()
    assert (found.plies, found.sides) == (len(frame), frame.groupby(["game_id", "player"]).ngroups)
    assert found.pooled_slope == pytest.approx(np.polyfit(x, y, 1)[0])
    assert found.within_slope == pytest.approx((own_x * own_y).sum() / (own_x**2).sum())
    raised = plies.withColumn("accuracy", F.col("accuracy") + F.when(F.col("player") == "White", 7.0).otherwise(0.0))
    assert progress.thinking_slopes(raised).first().within_slope == pytest.approx(found.within_slope)
    still = progress.thinking_slopes(plies.withColumn("time_spent", F.lit(3))).first()
    assert still.pooled_slope is None and still.within_slope is None
