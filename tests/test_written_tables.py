"""Tables and reports that jobs write: contents, files, side outputs and the sequence of rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pawnstorm.plans import accuracy, blunders, dumps_quality, speed_share
from pawnstorm.sources.dumps import GAME_COLUMNS, read_games, read_monthly_files
from pawnstorm.sources.reports import export_plies
from tests.conftest import assert_same


def test_ply_table_is_exported_in_the_chosen_number_of_files(spark, odd, tmp_path):
    path = tmp_path / "plies"
    plies = accuracy.ply_metrics(spark, odd, str(path), n_files=3)
    assert len(list(path.glob("*.parquet"))) == 3
    export_plies(plies, str(tmp_path / "csv"), "csv", 2)
    again = spark.read.schema(plies.schema).option("header", True).csv(str(tmp_path / "csv"))
    assert_same(again.toPandas(), plies.toPandas(), ["game_id", "move_index"])
    with pytest.raises(ValueError):
        export_plies(plies, str(tmp_path / "other"), "xml")


def test_band_report_has_one_sorted_file_per_month(spark, odd, tmp_path):
    report = accuracy.accuracy_by_fine_bands(spark, odd, output=str(tmp_path))
    months = {r.dump_month for r in report.select("dump_month").distinct().collect()}
    assert {p.name for p in tmp_path.glob("dump_month=*")} == {f"dump_month={m}" for m in months}
    for month in months:
        (file,) = (tmp_path / f"dump_month={month}").glob("*.csv")
        header, *lines = file.read_text().splitlines()
        assert header == "elo_band,time_bin,avg_accuracy,n_moves"
        keys = [tuple(map(int, line.split(",")[:2])) for line in lines]
        assert keys == sorted(keys)


@pytest.mark.parametrize(
    "job,keys",
    [
        (blunders.blunder_rates_by_year, ["Date", "PlayerElo", "TimeControlLevel"]),
        (accuracy.accuracy_by_think_time, ["year", "elo_band", "time_bin"]),
        (accuracy.accuracy_by_fine_bands, ["dump_month", "elo_band", "time_bin"]),
        (accuracy.accuracy_by_phase, ["year", "elo_band", "time_bin", "game_stage"]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_reports_are_sorted(spark, odd, job, keys):
    rows = [tuple(r[k] for k in keys) for r in job(spark, odd).collect()]
    assert len(rows) > 1 and rows == sorted(rows)


@pytest.mark.parametrize(
    "job,keys,folders",
    [
        (blunders.blunder_rates_by_year, ["Date", "PlayerElo", "TimeControlLevel"], 1),
        (speed_share.speed_share_by_rating, ["RatingLevel", "TimeCategory"], 2),
        (accuracy.accuracy_by_think_time, ["elo_band", "time_bin"], 2),
        (accuracy.accuracy_by_phase, ["year", "elo_band", "time_bin", "game_stage"], None),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_yearly_reports_are_written_sorted(spark, odd, tmp_path, job, keys, folders):
    report = job(spark, odd, years=[2021, 2022], output=str(tmp_path / "out"))
    files = sorted((tmp_path / "out").rglob("*.csv"))
    assert folders is None or len(files) == folders
    kinds, rows = dict(report.dtypes), 0
    last = []
    for file in files:
        own = pd.read_csv(file)
        found = [tuple(int(r[k]) if kinds[k] in ("int", "bigint") else str(r[k]) for k in keys) for _, r in own.iterrows()]
        assert found == sorted(found)
        assert folders or not last or not found or last[-1] <= found[0]
        last = found or last
        rows += len(found)
    assert rows == report.count() > 1


def test_monthly_files_by_path_and_wildcard(spark, odd, tmp_path):
    months = ["2019-01", "2019-02", "2020-01"]
    games = read_games(spark, odd, months=months)
    for month in months:
        games.filter(F.col("dump_month") == month).drop("dump_month").write.parquet(f"{tmp_path}/games_{month}.parquet")
    read = read_monthly_files(spark, [f"{tmp_path}/games_2019*.parquet", f"{tmp_path}/games_2020-01.parquet", f"{tmp_path}/*-01.parquet"])
    assert read.select(*GAME_COLUMNS).exceptAll(games).count() == 0 and read.count() == games.count()
    assert {tuple(r) for r in read.select("dump_month", "year", "month").distinct().collect()} == {
        ("2019-01", 2019, 1), ("2019-02", 2019, 2), ("2020-01", 2020, 1)
    }
    with pytest.raises(FileNotFoundError):
        read_monthly_files(spark, [f"{tmp_path}/games_2030*.parquet"])


def test_deduplicated_table_can_be_written_again(spark, odd, tmp_path):
    first = dumps_quality.dedupe_games(spark, odd, str(tmp_path)).count()
    assert dumps_quality.dedupe_games(spark, odd, str(tmp_path)).count() == first
    assert first == read_games(spark, odd).select("Site").distinct().count()
