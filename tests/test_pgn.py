"""Importing PGN files; the games are made up for the test."""

from __future__ import annotations

import pytest

from pawnstorm.sources import pgn

FIRST = """[Event "Rated \\"Blitz\\" game \\\\ cup"]
[WhiteElo "1510"]
[Site "https://example.org/g/a"]
[WhiteRatingDiff "+6"]
[BlackElo "?"]
[Opening ""]
[Annotator "nobody"]

1. e4 { [%eval 0.17] [%clk 0:03:00] }
1... c5  2. Nf3
d6 1-0

[Site "https://example.org/g/b"]
[Result "*"]



[Event "no address"]
[White "someone"]

1. d4 *

"""


def test_tags_moves_and_unreadable_games(spark, tmp_path):
    (tmp_path / "archive_2019-02.pgn").write_text(FIRST)
    (tmp_path / "archive_2019-03.pgn").write_text("")
    found = {r.Site[-1]: r for r in pgn.import_pgn(spark, [f"{tmp_path}/*.pgn"], f"{tmp_path}/out").collect()}
    a, b = found["a"], found["b"]
    assert len(found) == 2 and a.dump_month == b.dump_month == "2019-02"
    assert a.Event == 'Rated "Blitz" game \\ cup' and a.Opening == "" and a.ECO is None
    assert (a.WhiteElo, a.BlackElo, a.WhiteRatingDiff) == (1510, None, 6)
    assert a.Moves == "1. e4 { [%eval 0.17] [%clk 0:03:00] } 1... c5  2. Nf3 d6 1-0"
    assert b.Moves is None and b.Result == "*"
    (bad,) = pgn.read_unreadable(spark, f"{tmp_path}/out").collect()
    assert bad.file.endswith("archive_2019-02.pgn") and "someone" in bad.text


@pytest.mark.parametrize("split", [37, 64, 1000])
def test_games_across_file_splits_stay_whole(spark, tmp_path, split):
    games = [f'[Event "{i}"]\n[Site "s{i}"]\n\n1. e4 e5 {{ {"x" * (i % 50)} }} 1-0\n\n' for i in range(60)]
    (tmp_path / "a_2020-01.pgn").write_text("".join(games))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        found = pgn.import_pgn(spark, [str(tmp_path / "a_2020-01.pgn")], f"{tmp_path}/out").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {(r.Event, r.Site, len(r.Moves)) for r in found} == {(str(i), f"s{i}", 17 + i % 50) for i in range(60)}
    assert len(found) == 60
