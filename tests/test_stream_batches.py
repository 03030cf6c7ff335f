"""Streams of dumps give the same result however many files a dump has."""

from __future__ import annotations

import os
import tempfile

import pytest

from pawnstorm.sources.dumps import read_games
from pawnstorm.streaming import dumps
from tests.conftest import assert_same


def _land(spark, tables, files_per_dump):
    """Three dumps as files that arrive in the sequence of their months."""
    landing = tempfile.mkdtemp(prefix="landing-")
    games = read_games(spark, tables)
    months = [r.dump_month for r in games.select("dump_month").distinct().orderBy("dump_month").collect()][-3:]
    for i, month in enumerate(months):
        games.filter(games.dump_month == month).repartition(files_per_dump, "Site").write.parquet(f"{landing}/{month}")
        for name in os.listdir(f"{landing}/{month}"):
            os.utime(f"{landing}/{month}/{name}", (1_700_000_000 + 60 * i,) * 2)
    return landing


@pytest.mark.parametrize("files_per_dump, files_per_batch", [(30, 12), (5, 1)])
def test_hourly_counts_do_not_depend_on_files(spark, odd, files_per_dump, files_per_batch):
    whole = dumps.games_per_hour_stream(spark, _land(spark, odd, 1)).toPandas()
    found = dumps.games_per_hour_stream(spark, _land(spark, odd, files_per_dump), files_per_batch=files_per_batch).toPandas()
    assert whole.games.sum() > 0
    assert_same(found, whole, ["window_start"])
