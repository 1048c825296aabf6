"""Values at the edge of their types: no single message may end a job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.plans import lateness, windows
from meterflow.plans.models import kmeans_fixed_point

EXTREMES = [99_999_999_999_999_999, 2 ** 63 - 1, -2 ** 63]
START = 1_577_145_600_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A made-up message table: one household's readings, with impossible times last."""
    times = [START, START + 1000, START + 240_000, *EXTREMES]
    rows = [(i, "household1", dt.datetime(2019, 12, 24), f"d,{t},1,{10 * i},0,0,0,u1,2,x,50.0,flat")
            for i, t in enumerate(times)]
    folder = str(tmp_path_factory.mktemp("extremes"))
    spark.createDataFrame(rows, schemas.MESSAGES).write.parquet(f"{folder}/meter_messages.parquet")
    return folder


def test_batch_windows_keep_all_rows(spark, tables):
    assigned = {r["seq"]: r["event_time"] for r in windows.window_assign(spark, tables).collect()}
    assert [assigned[i] is None for i in range(6)] == [False] * 3 + [True] * 3
    peaks = {r["ts_ms"]: r["power"] for r in windows.window_peak(spark, tables).collect()}
    assert peaks == {START + 1000: 10, START + 240_000: 20, **dict(zip(EXTREMES, (30, 40, 50)))}
    assert windows.window_average(spark, tables).count() == 5
    assert {r["seq"] for r in lateness.late_row_capture(spark, tables).collect()} <= {4, 5}


def test_clusters_are_a_fixed_point(spark):
    # made-up profiles around three levels
    points = spark.range(30).select(
        F.col("id").cast("string").alias("user_id"),
        F.array(*[(F.col("id") % 3) * 10.0 + F.col("id") / 100 + h for h in range(24)]).alias("profile"))
    found = kmeans_fixed_point(points, 3).collect()
    assert len({(int(r["user_id"]) % 3, r["cluster"]) for r in found}) == 3
