"""Physical-plan properties that matter at scale, checked with explain()."""

from __future__ import annotations

import pytest

from pawnstorm.plans import accuracy, blunders, dumps_quality, games, moves, players, speed_share
from pawnstorm.sources.dumps import read_games


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_speed_share_does_not_read_movetext(spark, sf001):
    plan = _plan(speed_share.speed_share(read_games(spark, sf001), ["year"]))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("Moves" not in line for line in scan)


def test_ply_table_shuffles_games_once(spark, sf001):
    plan = _plan(accuracy.ply_phases(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan
    # The eval filter reaches the scan.
    assert "StringContains(Moves,%eval)" in plan


def test_blunder_report_shuffles_small_rows(spark, sf001):
    plan = _plan(blunders.blunder_rates(read_games(spark, sf001)))
    first_exchange = plan.split("Exchange hashpartitioning(Site")[1].split("\n")[0]
    assert "Moves" not in first_exchange


@pytest.mark.parametrize(
    "job",
    [games.games_per_month_by_speed, games.eval_population_by_year, games.game_length_distribution,
     games.first_move_popularity, games.castling_rates, dumps_quality.movetext_profile_by_month],
    ids=lambda f: f.__name__,
)
def test_facts_replace_movetext_before_the_shuffle(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # What the window over copies receives is the list of columns that is shuffled.
    below = plan.split("Window [", 1)[1].split("Project [", 1)[1].split("\n")[0]
    names = [part.split(" AS ")[-1].strip() for part in below.rsplit("]", 1)[0].split(", ")]
    assert names and not any(n.startswith("Moves#") for n in names)


@pytest.mark.parametrize(
    "report", [blunders.blunder_rates, speed_share.speed_share, accuracy.accuracy_by_time, accuracy.accuracy_by_stage], ids=lambda f: f.__name__
)
def test_written_reports_have_no_python_udfs(spark, sf001, report):
    plan = _plan(report(read_games(spark, sf001)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "job",
    [games.castling_rates, moves.player_game_accuracy, players.longest_win_streaks],
    ids=lambda f: f.__name__,
)
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_player_windows_are_not_keyed_by_username_alone(spark, sf001):
    plan = _plan(players.longest_win_streaks(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "username" in line]
    assert windows
    for line in windows:
        partition_keys = line.rsplit("], [", 2)[-2]
        assert "UTCDate" in partition_keys
