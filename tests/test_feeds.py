"""Feed, household and lateness reports against their reference SQL."""

import pytest

from meterflow.plans import feeds as PF
from meterflow.plans import lateness as PL
from meterflow.plans import windows as PW
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (PF.parse_error_quarantine, PF.PARSE_ERROR_QUARANTINE_SQL),
    (PF.parse_failure_summary, PF.PARSE_FAILURE_SUMMARY_SQL),
    (PF.payload_size_gate, PF.PAYLOAD_SIZE_GATE_SQL),
    (PF.topic_household_map, PF.TOPIC_HOUSEHOLD_MAP_SQL),
    (PF.cross_topic_duplicates, PF.CROSS_TOPIC_DUPLICATES_SQL),
    (PF.resent_messages, PF.RESENT_MESSAGES_SQL),
    (PF.topic_throughput, PF.TOPIC_THROUGHPUT_SQL),
    (PF.clock_anomalies, PF.CLOCK_ANOMALIES_SQL),
    (PF.frequent_households, PF.FREQUENT_HOUSEHOLDS_SQL),
    (PF.households_first_seen, PF.HOUSEHOLDS_FIRST_SEEN_SQL),
    (PF.reading_dedup, PF.READING_DEDUP_SQL),
    (PF.home_type_window_power, PF.HOME_TYPE_WINDOW_POWER_SQL),
    (PF.household_rank_in_home_type, PF.HOUSEHOLD_RANK_IN_HOME_TYPE_SQL),
    (PF.power_per_person, PF.POWER_PER_PERSON_SQL),
    (PF.daily_load_factor, PF.DAILY_LOAD_FACTOR_SQL),
    (PF.meter_sessions, PF.METER_SESSIONS_SQL),
    (PF.reading_cadence, PF.READING_CADENCE_SQL),
    (PL.watermark_audit, PL.WATERMARK_AUDIT_SQL),
    (PL.late_row_capture, PL.LATE_ROW_CAPTURE_SQL),
    (PL.late_reading_report, PL.LATE_READING_REPORT_SQL),
    (PL.late_window_corrections, PL.LATE_WINDOW_CORRECTIONS_SQL),
    (PL.subtask_watermark_drops, PL.SUBTASK_WATERMARK_DROPS_SQL),
    (PW.power_spike_windows, PW.POWER_SPIKE_WINDOWS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    d = data_dir(tables)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_gaps_between_readings_are_found_once(spark):
    plan = PF.reading_cadence(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "gap_ms" in plan and "ts_ms" not in plan
