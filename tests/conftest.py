"""Shared fixtures: a local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from pawnstorm.session import ensure_checkpoint_dir

TABLES = ["games", "players", "analyses", "dump_months"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pawnstorm-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="pawnstorm-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_localize(None)
        elif out[c].dtype == object:
            out[c] = out[c].where(out[c].notna(), None)
    out = out.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual, keys)
    e = _normalise(expected, keys)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            av = pd.to_numeric(av, errors="coerce").astype(float)
            ev = pd.to_numeric(ev, errors="coerce").astype(float)
            both_null = av.isna() & ev.isna()
            close = (av - ev).abs() <= (1e-9 + rtol * ev.abs())
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c} differs:\n{pd.concat([a[bad], e[bad]], axis=1).head()}"
        else:
            an = av.astype(object).where(av.notna(), None).tolist()
            en = ev.astype(object).where(ev.notna(), None).tolist()
            an = [x.item() if hasattr(x, "item") else x for x in an]
            en = [x.item() if hasattr(x, "item") else x for x in en]
            assert an == en, f"column {c} differs"
