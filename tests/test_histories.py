"""Features before games, sittings and the opening tree, against plain loops over the games."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pawnstorm.functions.dates import start_time
from pawnstorm.plans import histories, openings
from pawnstorm.sources.dumps import read_games

POINTS = {"1-0": (1.0, 0.0), "1/2-1/2": (0.5, 0.5), "0-1": (0.0, 1.0)}


@pytest.fixture(scope="module")
def games(spark, odd):
    """Games of the small table, and made-up ones: a busy bot, equal starts, self-play and long shared lines."""
    real = read_games(spark, odd)
    rows = []
    for i in range(120):
        start = 80_000 + (i // 2) * (1900 if i % 10 < 8 else 3700)
        clock = f"{start // 3600 % 24:02d}:{start // 60 % 60:02d}:{start % 60:02d}"
        moves = " ".join(f"m{j}" for j in range(40 if i < 3 else i % 7)) + " 1-0"
        rows.append((f"x{i:03d}", "2018-05", "bot", "bot" if i == 7 else f"p{i % 3}", ["1-0", "0-1", "1/2-1/2", "*"][i % 4],
                     f"2018.04.{30 if start < 86_400 else start // 86_400:02d}", clock, None if i % 5 == 0 else 1500 + i, 1400, i if i % 3 else None, -i, moves))
    names = "Site string, dump_month string, White string, Black string, Result string, UTCDate string, UTCTime string, WhiteElo int, BlackElo int, WhiteRatingDiff int, BlackRatingDiff int, Moves string"
    return real.unionByName(spark.createDataFrame(rows, names), allowMissingColumns=True).cache()


@pytest.fixture(scope="module")
def latest(games):
    columns = ["Site", "dump_month", "White", "Black", "Result", "WhiteElo", "BlackElo", "WhiteRatingDiff", "BlackRatingDiff", "Moves"]
    frame = games.select(*columns, F.unix_seconds(start_time()).alias("at")).toPandas()
    return frame.sort_values("dump_month").drop_duplicates("Site", keep="last").astype(object).where(lambda x: x.notna(), None)


def _seats(latest):
    for g in latest.itertuples():
        points = POINTS.get(g.Result, (None, None))
        yield g.Site, "White", g.White, g.Black, g.at, g.WhiteElo, points[0], g.WhiteRatingDiff
        yield g.Site, "Black", g.Black, g.White, g.at, g.BlackElo, points[1], g.BlackRatingDiff


def test_features_equal_a_plain_loop(games, latest):
    own = defaultdict(list)
    for seat in _seats(latest):
        if seat[2] != seat[3]:
            own[seat[2]].append(seat)
    expected = {}
    for played in own.values():
        for site, player, name, opponent, at, *_ in played:
            before = [s for s in played if s[4] < at]
            scores = [s[6] for s in before if s[6] is not None]
            rated = max(((s[4], s[0], s[5]) for s in before if s[5] is not None), default=(None,) * 3)
            expected[site, player] = (
                name, len(before), sum(s[4] >= at - 30 * 86_400 for s in before), sum(scores) / len(scores) if scores else None,
                rated[2], at - max(s[4] for s in before) if before else None, sum(s[3] == opponent for s in before),
            )
    found = {(r[0], r[1]): tuple(r[2:]) for r in histories.features_before_games(games).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key


@pytest.mark.parametrize("longest_break", [3600, 1800, 90_000])
def test_sittings_equal_a_plain_loop(games, latest, longest_break):
    own = defaultdict(list)
    for seat in _seats(latest):
        own[seat[2]].append((seat[4], seat[6] or 0.0, seat[7]))
    expected = set()
    for name, played in own.items():
        played.sort(key=lambda s: s[0])
        sitting = []
        for seat in [*played, None]:
            if sitting and (seat is None or seat[0] - sitting[-1][0] > longest_break):
                changes = [s[2] for s in sitting if s[2] is not None]
                expected.add((name, sitting[0][0], sitting[-1][0], len(sitting), sum(s[1] for s in sitting), sum(changes) if changes else None))
                sitting = []
            sitting.append(seat)
    found = histories.sittings(games, longest_break)
    found = found.withColumns({c: F.unix_seconds(c) for c in ("session_start", "last_start")})
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("min_games", [2, 5])
def test_opening_tree_equals_all_beginnings(games, latest, min_games):
    lines, results = Counter(), Counter()
    for g in latest.itertuples():
        if g.Moves is not None:
            tokens = re.sub(r"\{[^}]*\}", " ", g.Moves).split()
            tokens = [t for t in tokens if not re.fullmatch(r"\d+\.(\.\.)?", t)]
            if tokens and tokens[-1] in (*POINTS, "*"):
                tokens.pop()
            tokens = [re.sub(r"[?!]+$", "", t) for t in tokens]
            for n in range(1, len(tokens) + 1):
                line = " ".join(tokens[:n]), n
                lines[line] += 1
                results[line, g.Result] += 1
    expected = {(*k, n, *(results[k, r] for r in ("1-0", "1/2-1/2", "0-1"))) for k, n in lines.items() if n >= min_games}
    found = openings.opening_tree(games, min_games).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert max(r.plies for r in found) == (40 if min_games == 2 else max(k[1] for k, n in lines.items() if n >= 5))


def test_no_games_give_no_rows(games):
    none = games.filter("false")
    assert histories.features_before_games(none).count() == histories.sittings(none).count() == openings.opening_tree(none).count() == 0
