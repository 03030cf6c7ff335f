"""Game-level reports against their reference SQL on regular and odd tables."""

from __future__ import annotations

import pytest

from pawnstorm.plans import games as G
from tests.conftest import assert_same, duck

CASES = [
    (G.games_per_month_by_speed, G.GAMES_PER_MONTH_BY_SPEED_SQL, ["month", "speed"]),
    (G.rating_distribution_by_year, G.RATING_DISTRIBUTION_BY_YEAR_SQL, ["year", "band"]),
    (G.result_rates_by_rating_gap, G.RESULT_RATES_BY_RATING_GAP_SQL, ["gap_bin"]),
    (G.white_score_by_speed_and_level, G.WHITE_SCORE_BY_SPEED_AND_LEVEL_SQL, ["speed", "level"]),
    (G.termination_shares_by_speed, G.TERMINATION_SHARES_BY_SPEED_SQL, ["year", "speed", "Termination"]),
    (G.opening_popularity_by_level, G.OPENING_POPULARITY_BY_LEVEL_SQL, ["level", "family"]),
    (G.opening_family_scores, G.OPENING_FAMILY_SCORES_SQL, ["family", "eco_group"]),
    (G.game_length_distribution, G.GAME_LENGTH_DISTRIBUTION_SQL, ["speed", "length_bin"]),
    (G.hourly_activity, G.HOURLY_ACTIVITY_SQL, ["year", "weekday", "hour"]),
    (G.event_kind_share, G.EVENT_KIND_SHARE_SQL, ["year", "kind"]),
    (G.title_performance, G.TITLE_PERFORMANCE_SQL, ["title"]),
    (G.tournament_summary, G.TOURNAMENT_SUMMARY_SQL, ["event_url"]),
    (G.eval_population_by_year, G.EVAL_POPULATION_BY_YEAR_SQL, ["year"]),
    (G.time_control_catalog, G.TIME_CONTROL_CATALOG_SQL, ["TimeControl"]),
    (G.first_move_popularity, G.FIRST_MOVE_POPULARITY_SQL, ["year", "first_move"]),
    (G.castling_rates, G.CASTLING_RATES_SQL, ["speed"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_game_report_matches_reference_sql(spark, data_root, tables, job, sql, keys):
    tables_dir = f"{data_root}/{tables}"
    actual = job(spark, tables_dir).toPandas()
    expected = duck(tables_dir, sql)
    assert len(actual) > 0
    assert_same(actual, expected, keys)
