"""Upserts are idempotent and keep the newest version of each key."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from barlytics.sources import sinks

SCHEMA = "symbol string, ts timestamp, close double, ingested_at timestamp, bar_month string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_upsert_replaces_and_reruns_cleanly(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-", dir="/tmp"), "bars")
    d = dt.datetime(2024, 1, 2)
    first = [("A", d, 1.0, dt.datetime(2024, 1, 3), "2024-01"), ("B", d, 2.0, dt.datetime(2024, 1, 3), "2024-01")]
    sinks.upsert(spark, rows(spark, first), path, ["symbol", "ts"], ["ingested_at"], "bar_month")
    later = [("A", d, 1.5, dt.datetime(2024, 1, 9), "2024-01")]
    for _ in range(2):
        sinks.upsert(spark, rows(spark, later), path, ["symbol", "ts"], ["ingested_at"], "bar_month")
    stored = {r.symbol: r.close for r in spark.read.parquet(path).collect()}
    assert stored == {"A": 1.5, "B": 2.0}
    older = [("A", d, 9.9, dt.datetime(2024, 1, 4), "2024-01")]
    sinks.upsert(spark, rows(spark, older), path, ["symbol", "ts"], ["ingested_at"], "bar_month")
    assert {r.symbol: r.close for r in spark.read.parquet(path).collect()} == {"A": 1.5, "B": 2.0}
