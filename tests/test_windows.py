"""Window queries over the message log against their reference SQL."""

import pytest

from meterflow.plans import windows as PW
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (PW.parse_readings, PW.PARSE_READINGS_SQL),
    (PW.window_average, PW.WINDOW_AVERAGE_SQL),
    (PW.window_peak, PW.WINDOW_PEAK_SQL),
    (PW.window_power_summary, PW.WINDOW_POWER_SUMMARY_SQL),
    (PW.average_result_lines, PW.AVERAGE_RESULT_LINES_SQL),
    (PW.peak_result_lines, PW.PEAK_RESULT_LINES_SQL),
    (PW.unknown_household_windows, PW.UNKNOWN_HOUSEHOLD_WINDOWS_SQL),
    (PW.grid_load_per_window, PW.GRID_LOAD_PER_WINDOW_SQL),
    (PW.sorted_results, PW.SORTED_RESULTS_SQL),
    (PW.top_peak_windows, PW.TOP_PEAK_WINDOWS_SQL),
    (PW.window_assign, PW.WINDOW_ASSIGN_SQL),
    (PW.console_debug_lines, PW.CONSOLE_DEBUG_LINES_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    d = data_dir(tables)
    assert_same_rows(query(spark, d), duck(d), sql)
