"""Choice of the watermark delay and plausibility of meters: against their SQL, and on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.plans import exports, lateness
from meterflow.schemas import EXPORTS
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name", [(lateness, "watermark_delay_tradeoff"), (exports, "meter_plausibility")])
def test_query_equals_its_sql(spark, module, name, tables):
    assert_same_rows(getattr(module, name)(spark, data_dir(tables)), duck(data_dir(tables)), getattr(module, f"{name.upper()}_SQL"))


def test_longer_delays_drop_less_and_wait_longer(spark):
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    # windows of 10 ms; the third reading arrives after its window has closed without a delay
    rows = [(1, 3, 4), (2, 12, 8), (3, 5, 10), (4, 27, 6), (5, -2, 1)]
    readings = spark.createDataFrame([(seq, ts, power, "a", start + dt.timedelta(milliseconds=100 * seq)) for seq, ts, power in rows],
                                     "seq long, ts_ms long, power long, user_id string, arrived_at timestamp")
    found = lateness.compare_delays(lateness.mark_late(readings, size_ms=10), (0, 5, 20, 100), 10).orderBy("delay_ms").collect()
    # waits without delay: 100 - 0, 200 - 10 and 400 - 20; with 5 ms: 200 - 0, 400 - 10 and 400 - 20
    assert [tuple(r) for r in found] == [(0, 2, 2, 190), (5, 1, 1, 380), (20, 1, 1, 400), (100, 0, 0, None)]


def test_no_readings_cost_nothing(spark):
    none = spark.createDataFrame([], "seq long, ts_ms long, power long, user_id string, arrived_at timestamp")
    assert {tuple(r) for r in lateness.compare_delays(lateness.mark_late(none), (0, 9)).collect()} == {(0, 0, 0, None), (9, 0, 0, None)}


def test_scaled_power_leaves_the_fleet_ratio(spark, tmp_path):
    hour = 3_600_000
    rows = [("a.csv", None, i * hour, 10 * i, 10, 5, 5, None if i else 1, None) for i in range(4)]
    rows += [("b.csv", None, i * hour, 30 * i, 10, 1, 1, 1, None) for i in (0, 1, 2)] + [("b.csv", None, 3 * hour, 0, -7, 1, 1, 1, None)]
    rows += [("c.csv", None, 5, 5, 5, 5, 0, 0, None)] * 2
    one, many = (str(tmp_path / name) for name in ("one", "many"))
    table = spark.createDataFrame(rows, EXPORTS)
    table.write.parquet(f"{one}/meter_exports.parquet")
    table.withColumn("power", F.col("power") * 8).write.parquet(f"{many}/meter_exports.parquet")
    found, scaled = ({r.user_id: r for r in exports.meter_plausibility(spark, d).collect()} for d in (one, many))
    assert tuple(found["a"])[1:] == (4, 30, 30.0, 1.0, 1.0)
    assert tuple(found["b"])[1:5] == (4, 60, 20.0, 3.0) and found["b"].phase_gap == (3 * 7 + 10) / 4
    assert tuple(found["c"])[1:] == (1, 0, 0.0, None, 0.0)
    assert {k: r.fleet_ratio for k, r in scaled.items()} == {k: r.fleet_ratio for k, r in found.items()}
