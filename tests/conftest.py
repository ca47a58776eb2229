"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = ["bars", "ticks", "signals", "strategy_grid", "instruments"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from barlytics.session import build_session

    scratch = tempfile.mkdtemp(prefix="barlytics-test-", dir="/tmp")
    session = build_session(
        "local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.local.dir": scratch,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    got, exp = _normalize(got), _normalize(exp)
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got = got.sort_values(keys).reset_index(drop=True)
    exp = exp[got.columns].sort_values(keys).reset_index(drop=True)
    dup = got.duplicated(subset=keys).sum()
    assert dup == 0, f"{dup} duplicate keys"
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype="float64")
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype="float64")
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.flatnonzero(~ok)
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows:\n{got.loc[bad[:5], keys + [c]]}\n{b[bad[:5]]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c}: NULL pattern differs"
            assert (a[~an].astype(str).to_numpy() == b[~bn].astype(str).to_numpy()).all(), f"column {c} differs"


def check_against_sql(spark_df, sql: str, root: str, keys: list[str], **tol):
    exp = duck(root).sql(sql).df()
    assert_frames_match(spark_df.toPandas(), exp, keys, **tol)
