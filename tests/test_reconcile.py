"""Reconciliation and completion queries: against their SQL, and on small rows made up for the tests."""

import pytest

from meterflow.plans import reconcile
from tests.conftest import assert_same_rows, data_dir, duck

QUERIES = ["live_export_reconciliation", "gapless_window_series", "household_info_clean", "results_backfill"]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_its_sql(spark, name, tables):
    assert_same_rows(getattr(reconcile, name)(spark, data_dir(tables)), duck(data_dir(tables)), getattr(reconcile, f"{name.upper()}_SQL"))


def test_gaps_are_filled_from_earlier_days(spark):
    day, size = reconcile.DAY_MS, reconcile.DAY_MS // 4
    known = [("a", size, 2, 10), ("a", 2 * day, 1, 20), ("a", 2 * day + 2 * size, 1, -5), ("b", -size, 1, 7)]
    found = reconcile.fill_windows(spark.createDataFrame(known, "user_id string, window_start_ms long, readings long, avg_power long"), size)
    assert sorted((r.user_id, r.window_start_ms // size, r.readings, r.filled_power) for r in found.collect()) == [
        ("a", 0, 0, None), ("a", 1, 2, 10), ("a", 2, 0, 10), ("a", 3, 0, 10),
        ("a", 8, 1, 20), ("a", 9, 0, 20), ("a", 10, 1, -5), ("a", 11, 0, -5),
        ("b", -4, 0, None), ("b", -3, 0, None), ("b", -2, 0, None), ("b", -1, 1, 7)]


def test_household_rows_agree_or_conflict(spark):
    rows = [(" A1 ", 2, " x", 50.0, "Flat "), ("a1", None, "", float("nan"), "flat"), ("a1", 3, "x", None, "  "), ("  ", None, None, None, None)]
    found = reconcile.clean_household_info(spark.createDataFrame(
        rows, "user_id string, number_of_people long, info_extra string, square_meters double, home_type string"))
    assert {r.user_id: tuple(r)[1:] for r in found.collect()} == {
        "a1": (None, None, 50.0, "flat", 3, ["info_extra", "number_of_people"]), "": (None, None, None, None, 1, [])}


def test_stored_results_win_and_a_rerun_changes_nothing(spark):
    stored = spark.createDataFrame([("average", "a", 0, 1, 99)], "kind string, user_id string, window_start_ms long, ts_ms long, value long")
    readings = spark.createDataFrame([("a", 5, 1), ("a", 9, 8), ("a", 7, 8), ("b", 240000, -3)], "user_id string, ts_ms long, power long")
    once = reconcile.complete_results(stored, readings)
    rows = {tuple(r) for r in once.collect()}
    assert rows == {("average", "a", 0, 1, 99, "stored"), ("peak", "a", 0, 7, 8, "recomputed"),
                    ("average", "b", 240000, 240000, -3, "recomputed"), ("peak", "b", 240000, 240000, -3, "recomputed")}
    assert {tuple(r)[:5] for r in reconcile.complete_results(once.drop("source"), readings).collect()} == {r[:5] for r in rows}
