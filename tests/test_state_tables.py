"""Tables that keep state: safe replacement, incremental plies, streams with a stop, UTC times."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pawnstorm.functions.dates import in_utc, start_time
from pawnstorm.operators.graph import connected_components
from pawnstorm.plans import accuracy, blunders, dumps_quality
from pawnstorm.plans.incremental import INCREMENTAL_COLUMNS, update_ply_table
from pawnstorm.sources.dumps import GAMES_SCHEMA, read_games
from pawnstorm.streaming.dumps import accuracy_stream, blunder_stream, dedupe_stream, games_per_hour_stream
from tests.conftest import assert_same

# All games here are made up for the tests.


@pytest.mark.parametrize("step", [1, 2, 12])
def test_plies_do_not_depend_on_the_sequence_of_loads(spark, odd, tmp_path, step):
    months = ["2019-01", "2019-02", "2019-03", "2019-04"]
    update_ply_table(spark, odd, str(tmp_path), months=["2019-02"])
    final = update_ply_table(spark, odd, str(tmp_path), months=months, batch_months=step)
    expected = accuracy.eval_plies(read_games(spark, odd, months=months)).select(*INCREMENTAL_COLUMNS)
    assert_same(final.toPandas(), expected.toPandas(), ["game_id", "move_index"])


def _land(games, folder, month):
    games.filter(F.col("dump_month") == month).coalesce(1).write.parquet(f"{folder}/{month}")


def test_streams_resume_and_match_batch_results(spark, odd, tmp_path):
    months = ["2019-01", "2019-02", "2019-03", "2019-04"]
    games = read_games(spark, odd, months=months)
    landing, whole = str(tmp_path / "landing"), str(tmp_path / "whole")
    for part in (months[:2], months[2:]):
        for month in part:
            _land(games, landing, month)
        report = blunder_stream(spark, landing, str(tmp_path / "blunders")).toPandas()
        moves = accuracy_stream(spark, landing, str(tmp_path / "accuracy")).toPandas()
        table = dedupe_stream(spark, landing, str(tmp_path / "games")).toPandas()
    games.write.parquet(f"{whole}/games.parquet")
    assert report.equals(blunders.blunder_rates_by_year(spark, whole).toPandas())
    assert_same(moves, accuracy.accuracy_by_think_time(spark, whole).toPandas(), ["year", "elo_band", "time_bin"])
    expected = dumps_quality.dedupe_games(spark, whole).select(*table.columns).toPandas()
    assert list(table.columns) == GAMES_SCHEMA.fieldNames()
    assert_same(table, expected, ["Site"])


def test_late_games_are_not_counted(spark, tmp_path):
    starts = [
        ("2019-01", "a", "2019.01.10"), ("2019-01", "b", "2019.01.31"), ("2019-02", "c", "2019.02.28"),
        ("2019-02", "late1", "2019.01.15"), ("2019-03", "d", "2019.03.31"), ("2019-03", "late2", "2019.02.10"),
        ("2019-03", "c", "2019.02.28"),
    ]
    rows = spark.createDataFrame(starts, "dump_month string, Site string, UTCDate string").withColumn("UTCTime", F.lit("12:30:00"))
    games = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in GAMES_SCHEMA])
    for month in ("2019-01", "2019-02", "2019-03"):
        _land(games, str(tmp_path / "landing"), month)
        hours = games_per_hour_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    found = {(r.day, r.games) for r in hours.select(F.date_format("window_start", "MM-dd HH").alias("day"), "games").collect()}
    assert found == {("01-10 12", 1), ("01-31 12", 1), ("02-28 12", 1), ("03-31 12", 1)}


def test_times_are_utc_in_any_session(spark):
    row = spark.createDataFrame([("2019.07.01", "01:30:00")], "UTCDate string, UTCTime string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        start = row.select(F.unix_seconds(start_time()).alias("s"), in_utc(start_time()).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (start.s, start.u) == (1561944600, datetime(2019, 7, 1, 1, 30))


def test_unsettled_components_are_an_error(spark):
    chain = spark.createDataFrame([(f"v{i}", f"v{i + 1}") for i in range(6)], "src string, dst string")
    with pytest.raises(RuntimeError):
        connected_components(spark, chain, max_rounds=2)
