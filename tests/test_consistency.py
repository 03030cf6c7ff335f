"""Faults that are planted in made-up games are counted once per check and written."""

from __future__ import annotations

from datetime import datetime

from pawnstorm.plans import consistency
from pawnstorm.sources.dumps import GAMES_SCHEMA


def test_planted_faults(spark, tmp_path):
    good = {
        "Site": "good", "dump_month": "2020-02", "White": "ann", "Black": "bob", "Result": "1-0", "UTCDate": "2020.02.03", "UTCTime": "10:00:00",
        "TimeControl": "60+0", "Moves": "1. e4 { [%clk 0:01:00] } 1-0 ",
    }
    faults = [
        {}, {}, {"Site": "token", "Result": "0-1"}, {"Site": "nobody", "White": "x", "Black": "y"}, {"Site": "young", "UTCDate": "2019.12.31"},
        {"Site": "closed", "White": "cy"}, {"Site": "early", "dump_month": "2020-01"}, {"Site": "clockless", "Moves": "1. e4 1-0"},
        {"Site": "no moves", "Moves": None}, {"Site": "letters", "TimeControl": "-", "Moves": "1. e4 1-0"}, {"Site": "case", "White": "Ann"},
    ]
    rows = [tuple((good | f).get(c.name) for c in GAMES_SCHEMA) for f in faults]
    spark.createDataFrame(rows, GAMES_SCHEMA).write.parquet(f"{tmp_path}/games.parquet")
    made = datetime(2020, 1, 1)
    players = [("ann", made, None), ("bob", made, None), ("cy", made, datetime(2020, 2, 1))]
    spark.createDataFrame(players, "username string, created_at timestamp, closed_at timestamp").write.parquet(f"{tmp_path}/players.parquet")
    months = [("2020-01", False), ("2020-02", True)]
    spark.createDataFrame(months, "month string, has_clock_comments boolean").write.parquet(f"{tmp_path}/dump_months.parquet")
    report = consistency.archive_consistency_report(spark, str(tmp_path), f"{tmp_path}/out").collect()
    found = {(r.check, r.dump_month): (r.checked, r.failed) for r in report}
    assert found == {
        ("result_token", "2020-02"): (9, 1), ("result_token", "2020-01"): (1, 0),
        ("unknown_player", "2020-02"): (10, 2), ("unknown_player", "2020-01"): (1, 0),
        ("before_creation", "2020-02"): (10, 1), ("before_creation", "2020-01"): (1, 0),
        ("after_closure", "2020-02"): (10, 1), ("after_closure", "2020-01"): (1, 0),
        ("early_dump", "2020-02"): (10, 0), ("early_dump", "2020-01"): (1, 1),
        ("missing_clocks", "2020-02"): (8, 1),
    }
    written = {(r.check, r.Site) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert written == {
        ("result_token", "token"), ("unknown_player", "nobody"), ("unknown_player", "case"), ("before_creation", "young"),
        ("after_closure", "closed"), ("early_dump", "early"), ("missing_clocks", "clockless"),
    }
