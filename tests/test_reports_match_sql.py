"""Spark reports against their reference SQL, run by DuckDB over the same tables.

Both the regular and the odd tables (nulls, repeated rows, repeated keys) are
used, so deduplication, NULL ratings and malformed time controls are covered.
"""

from __future__ import annotations

import pytest

from pawnstorm.plans import accuracy, blunders, speed_share
from tests.conftest import assert_same, duck

CASES = [
    ("blunder_rates_by_year", blunders.blunder_rates_by_year, blunders.BLUNDER_RATES_BY_YEAR_SQL,
     ["Date", "PlayerElo", "TimeControlLevel"]),
    ("blunder_rates_timed_only", blunders.blunder_rates_timed_only, blunders.BLUNDER_RATES_TIMED_ONLY_SQL,
     ["Date", "PlayerElo", "TimeControlLevel"]),
    ("blunder_rates_without_closed_accounts", blunders.blunder_rates_without_closed_accounts,
     blunders.BLUNDER_RATES_WITHOUT_CLOSED_ACCOUNTS_SQL, ["Date", "PlayerElo", "TimeControlLevel"]),
    ("speed_share_by_rating", speed_share.speed_share_by_rating, speed_share.SPEED_SHARE_BY_RATING_SQL,
     ["year", "RatingLevel", "TimeCategory"]),
    ("ply_metrics", accuracy.ply_metrics, accuracy.PLY_METRICS_SQL, ["game_id", "move_index"]),
    ("ply_phases", accuracy.ply_phases, accuracy.PLY_PHASES_SQL, ["game_id", "move_index"]),
    ("accuracy_by_think_time", accuracy.accuracy_by_think_time, accuracy.ACCURACY_BY_THINK_TIME_SQL,
     ["year", "elo_band", "time_bin"]),
    ("accuracy_mover_view", accuracy.accuracy_mover_view, accuracy.ACCURACY_MOVER_VIEW_SQL,
     ["year", "elo_band", "time_bin"]),
    ("accuracy_with_increment", accuracy.accuracy_with_increment, accuracy.ACCURACY_WITH_INCREMENT_SQL,
     ["year", "elo_band", "time_bin"]),
    ("accuracy_by_think_time_quarterly", accuracy.accuracy_by_think_time_quarterly,
     accuracy.ACCURACY_BY_THINK_TIME_QUARTERLY_SQL, ["year", "quarter", "elo_band", "time_bin"]),
    ("accuracy_by_fine_bands", accuracy.accuracy_by_fine_bands, accuracy.ACCURACY_BY_FINE_BANDS_SQL,
     ["dump_month", "elo_band", "time_bin"]),
    ("accuracy_by_phase", accuracy.accuracy_by_phase, accuracy.ACCURACY_BY_PHASE_SQL,
     ["year", "elo_band", "time_bin", "game_stage"]),
    ("accuracy_by_phase_distinct_games", accuracy.accuracy_by_phase_distinct_games,
     accuracy.ACCURACY_BY_PHASE_DISTINCT_GAMES_SQL, ["year", "elo_band", "time_bin", "game_stage"]),
    ("rollup_fine_bands_to_levels", accuracy.rollup_fine_bands_to_levels, accuracy.ROLLUP_FINE_BANDS_TO_LEVELS_SQL,
     ["dump_month", "level", "time_bin"]),
    ("accuracy_curves", accuracy.accuracy_curves, accuracy.ACCURACY_CURVES_SQL, ["period", "series", "time_bin"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, tables, name, job, sql, keys):
    tables_dir = f"{data_root}/{tables}"
    actual = job(spark, tables_dir).toPandas()
    expected = duck(tables_dir, sql)
    assert len(actual) > 0
    assert_same(actual, expected, keys)
