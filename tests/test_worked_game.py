"""One hand-worked game and edge cases of the column functions.

The game is made up for the test (its moves are not legal chess); expected
values were worked out by hand from the formulas and rounded to 4 places.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawnstorm.functions import movetext as mt
from pawnstorm.functions.ratings import game_level, rating_band, rating_level
from pawnstorm.functions.timecontrol import speed
from pawnstorm.operators.plies import eval_plies
from pawnstorm.plans.blunders import blunder_rates, game_blunders
from pawnstorm.plans.speed_share import speed_share
from pawnstorm.sources.dumps import GAMES_SCHEMA

MOVES = " ".join([
    "1. e4 { [%eval 0.2] [%clk 0:03:00] } 1... d5 { [%eval 0.6] [%clk 0:03:00] }",
    "2. exd5 { [%eval 0.6] [%clk 0:02:58] } 2... Qxd5 { [%eval 0.7] [%clk 0:02:57] }",
    "3. Nc3 { [%eval 0.4] [%clk 0:02:59] } 3... Qxg2?? { [%eval 9.0] [%clk 0:02:50] }",
    "4. Bxg2 { [%eval 8.5] [%clk 0:02:55] } 4... Bg4? { [%eval 11.0] [%clk 0:02:45] }",
    "5. Qxg4 { [%eval 10.5] [%clk 0:02:55] } 5... Kd8?! { [%eval #9] [%clk 0:02:40] }",
    "6. Nf3 { [%eval 12.0] [%clk 0:01:55] } 6... Ke8 { [%eval 13.0] [%clk 0:02:35] }",
    "7. O-O { [%eval 12.5] [%clk 0:00:54] } 1-0",
])

# move_index: (time_spent, win_percent, accuracy, mover-view accuracy, captures, king moves, stage)
EXPECTED = {
    0: (None, 51.8402, None, None, 0, 0, "beginning"),
    1: (None, 55.5008, 100.0, 84.8005, 0, 0, "beginning"),
    2: (2, 55.5008, 99.9999, 99.9999, 1, 0, "beginning"),
    3: (3, 56.4082, 100.0, 96.0033, 2, 0, "beginning"),
    4: (-1, 53.6754, 88.4268, 88.4268, 2, 0, "beginning"),
    5: (7, 96.4902, 100.0, 12.8268, 3, 0, "beginning"),
    6: (4, 95.8104, 96.9913, 96.9913, 4, 0, "beginning"),
    7: (5, 98.2881, 100.0, 89.4498, 4, 0, "beginning"),
    8: (0, 97.9491, 98.4885, 98.4885, 5, 0, "middle"),
    9: (5, None, None, None, 5, 1, "middle"),
    10: (60, 98.8091, None, None, 5, 1, "middle"),
    11: (5, 99.1729, 100.0, 98.3787, 5, 2, "end"),
    12: (61, 99.0074, 99.2590, 99.2590, 5, 2, "end"),
    13: (None, None, None, None, 5, 2, "end"),
}


def _game(spark, **overrides):
    row = {f.name: None for f in GAMES_SCHEMA.fields}
    row.update(Site="https://example.org/g/G1", dump_month="2023-01", UTCDate="2023.01.15", UTCTime="12:00:00",
               WhiteElo=1399, BlackElo=2000, TimeControl="180+2", Moves=MOVES, White="w", Black="b", Result="1-0")
    row.update(overrides)
    return spark.createDataFrame([tuple(row[f.name] for f in GAMES_SCHEMA.fields)], GAMES_SCHEMA)


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and round(a, 4) == pytest.approx(b, abs=1e-4)


def test_worked_game_ply_by_ply(spark):
    games = _game(spark)
    white = {r.move_index: r for r in eval_plies(games, phases=True).collect()}
    mover = {r.move_index: r for r in eval_plies(games, perspective="mover").collect()}
    assert sorted(white) == list(range(14))
    assert {r.game_id for r in white.values()} == {"7b0674fe8bcc6b043d3d1563afbe685b8e63a084d01561a2b1b10c7333b2266d"}
    for i, (spent, wp, acc, acc_m, caps, kings, stage) in EXPECTED.items():
        r = white[i]
        assert r.time_spent == spent, i
        assert _close(r.win_percent, wp), i
        assert _close(r.accuracy, acc), i
        assert _close(mover[i].accuracy, acc_m), i
        assert (r.captures, r.king_moves, r.game_stage) == (caps, kings, stage), i
        assert r.player == ("White" if i % 2 == 0 else "Black")
        assert r.player_elo == (1399 if i % 2 == 0 else 2000)


def test_worked_game_reports(spark):
    games = _game(spark)
    gb = game_blunders(games).first()
    assert (gb.WhiteBlunderCount, gb.BlackBlunderCount, gb.TotalBlunderCount) == (0, 1, 1)
    assert gb.TimeControlName == "Blitz"
    br = [tuple(r) for r in blunder_rates(games).collect()]
    assert br == [("2023", "Beginner", "Blitz", 1, 1, 1.0)]
    share = sorted((r.RatingLevel, r.TimeCategory, r["count"], r.total_count, r.percentage)
                   for r in speed_share(games).collect())
    assert share == [("Beginner", "Blitz", 1, 1, 100.0), ("Expert", "Blitz", 1, 1, 100.0)]


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_speed_schemes_and_bad_time_controls(spark):
    tcs = ["29+0", "30+0", "179+0", "180+0", "479+0", "480+0", "499+0", "500+0", "1499+0", "900+15", "0+1",
           "-", "600", None, "", "180 + 2"]
    share = _eval(spark, lambda c: speed(c, "share"), tcs)
    blunder = _eval(spark, lambda c: speed(c, "blunder"), tcs)
    assert share == ["UltraBullet", "Bullet", "Bullet", "Blitz", "Blitz", "Rapid", "Rapid", "Rapid", "Rapid",
                     "Classic", "Bullet", "Classic", "Classic", "Classic", "Classic", "Blitz"]
    assert blunder == ["Ultra Bullet", "Bullet", "Bullet", "Blitz", "Blitz", "Blitz", "Blitz", "Rapid", "Rapid",
                       "Classic", "Bullet", "Classic", "Classic", "Classic", "Classic", "Blitz"]


def test_rating_levels_and_bands(spark):
    assert _eval(spark, rating_level, [1399, 1400, 1999, 2000, None], "int") == [
        "Beginner", "Intermediate", "Intermediate", "Expert", "Expert"]
    pairs = spark.createDataFrame([(1399, 2500), (None, 1500), (None, None)], "w int, b int")
    assert [r[0] for r in pairs.select(game_level("w", "b")).collect()] == ["Beginner", "Intermediate", "Expert"]
    assert _eval(spark, rating_band, [1399, 1400], "int") == [1200, 1400]


def test_marks_evals_clocks_and_san(spark):
    assert _eval(spark, mt.blunder_count, ["a? b", "a?! b", "a?? b", "a??? b", "a???? b"]) == [0, 0, 1, 1, 2]
    assert _eval(spark, mt.centipawns, ["[%eval -0.5]", "[%eval 3]", "[%eval #-2]"]) == [-50.0, 300.0, None]
    assert _eval(spark, mt.clock_seconds, ["[%clk 1:02:03.9]", "no clock"]) == [3723, None]
    sans = _eval(spark, mt.san, ["9. exd8=Q+ {", "9... Nbd7 {", "9. Kxe2 {", "9. O-O-O {"])
    assert sans == ["exd8=Q+", "Nbd7", "Kxe2", ""]
    assert _eval(spark, mt.is_capture, sans) == [True, False, True, False]
    assert _eval(spark, mt.is_king_move, sans) == [False, False, True, False]


def test_side_split_without_black_numbers(spark):
    moves = "1. e4 e5 2. Nf3 1-0"
    assert _eval(spark, mt.white_moves, [moves]) == [moves]
    assert _eval(spark, mt.black_moves, [moves]) == [""]


def test_accuracy_clamps_to_zero_for_a_collapse(spark):
    moves = "1. e4 { [%eval 10] } 1... e5 { [%eval 10] } 2. Qh5 { [%eval -10] } 1-0"
    plies = {r.move_index: r for r in eval_plies(_game(spark, Moves=moves)).collect()}
    assert plies[2].accuracy == 0.0


def test_empty_input_gives_empty_reports(spark):
    empty = spark.createDataFrame([], GAMES_SCHEMA)
    assert blunder_rates(empty).count() == 0
    assert speed_share(empty).count() == 0
    assert eval_plies(empty).count() == 0
