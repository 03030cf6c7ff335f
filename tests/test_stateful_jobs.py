"""Jobs that write tables: ingest, incremental ply table, report bundle, merges."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from pawnstorm.plans import accuracy, blunders
from pawnstorm.plans.bundle import REPORTS, merge_quarterly_reports, yearly_report_frames, yearly_reports
from pawnstorm.plans.incremental import INCREMENTAL_COLUMNS, update_ply_table
from pawnstorm.sources.dumps import read_games
from pawnstorm.sources.ingest import ingest_months, read_quarantine
from tests.conftest import assert_same


def test_ingest_loads_each_month_once_and_resumes(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest_months(spark, odd, out, months=["2019-01", "2019-02", "2019-02"])
    raw = read_games(spark, odd, months=["2019-01", "2019-02"])
    assert first.count() == raw.count()
    assert first.columns[-3:] == ["year", "month", "game_id"]
    # A later run adds a month and reloads nothing twice.
    second = ingest_months(spark, odd, out, months=["2019-01", "2019-02", "2019-03"])
    assert second.count() == read_games(spark, odd, months=["2019-01", "2019-02", "2019-03"]).count()
    assert second.filter("dump_month = '2019-01'").count() == read_games(spark, odd, months=["2019-01"]).count()
    row = second.filter("dump_month = '2019-03'").first()
    assert row.year == 2019 and row.month == 3 and len(row.game_id) == 64
    q = read_quarantine(spark, out)
    flagged = raw.unionByName(read_games(spark, odd, months=["2019-03"])).filter(
        F.col("Moves").isNull() | ~F.coalesce(F.col("TimeControl").rlike(r"^\s*\d+\s*\+\s*\d+\s*$") | (F.col("TimeControl") == "-"), F.lit(False))
    )
    assert q.count() == flagged.count()


def test_incremental_ply_table_equals_full_build(spark, odd):
    table = tempfile.mkdtemp(prefix="plies-")
    months = sorted({r.dump_month for r in read_games(spark, odd).select("dump_month").distinct().collect()})
    # Process the first half, stop, then resume with everything in small batches.
    update_ply_table(spark, odd, table, months=months[: len(months) // 2], batch_months=5)
    final = update_ply_table(spark, odd, table, months=months, batch_months=7)
    expected = (
        accuracy.eval_plies(read_games(spark, odd))
        .select(*INCREMENTAL_COLUMNS)
    )
    assert_same(final.toPandas(), expected.toPandas(), ["game_id", "move_index"])


def test_bundle_writes_each_report_per_year(spark, sf001):
    out = tempfile.mkdtemp(prefix="bundle-")
    listing = yearly_reports(spark, sf001, out, years=[2018, 2023]).toPandas()
    assert sorted(listing.report.unique()) == sorted(REPORTS)
    assert set(listing.year) == {2018, 2023}
    frames = yearly_report_frames(read_games(spark, sf001, years=[2018, 2023]))
    for name, df in frames.items():
        counts = df.groupBy("year").count().toPandas().set_index("year")["count"]
        for _, r in listing[listing.report == name].iterrows():
            assert r.rows == counts.get(r.year, 0)
    # The bundle's think-time report equals the standalone report for the same years.
    think = spark.read.option("header", True).csv(f"{out}/accuracy_by_think_time")
    alone = accuracy.accuracy_by_think_time(spark, sf001, years=[2018, 2023]).toPandas()
    got = think.selectExpr("int(year) year", "elo_band", "bigint(time_bin) time_bin", "double(avg_accuracy) avg_accuracy",
                           "bigint(n_moves) n_moves").toPandas()
    assert_same(got, alone, ["year", "elo_band", "time_bin"], rtol=1e-12)
    # Rerunning replaces the same folders with the same rows.
    again = yearly_reports(spark, sf001, out, years=[2018, 2023]).toPandas()
    pd.testing.assert_frame_equal(listing, again)


def test_merged_quarters_match_yearly_counts(spark, sf001):
    merged = merge_quarterly_reports(spark, sf001, tempfile.mkdtemp(prefix="quarters-")).toPandas()
    yearly = accuracy.accuracy_by_think_time(spark, sf001).toPandas()
    keys = ["year", "elo_band", "time_bin"]
    joined = merged.merge(yearly, on=keys, suffixes=("", "_y"))
    assert len(joined) == len(yearly) == len(merged)
    assert (joined.n_moves == joined.n_moves_y).all()


def test_blunder_report_of_selected_years(spark, sf001):
    some = blunders.blunder_rates_by_year(spark, sf001, years=[2020, 2020]).toPandas()
    assert set(some.Date) == {"2020"}
