"""Hand-written vectors: positional parsing, window results, formats and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from meterflow.functions.keys import accepted_export, user_id_from_file
from meterflow.functions.parsing import parse_readings
from meterflow.operators.windows import window_average, window_peak
from meterflow.plans.results import parse_latency_lines, parse_result_lines

# (line, date, ts_ms, energy, power, user_id, people, square metres, home type, failed_at)
PARSE_CASES = [
    ("d,1000,5,10,3,3,4,u1,2,x,55.5,flat", "d", 1000, 5, 10, "u1", 2, 55.5, "flat", None),
    ("d,1000,5,10,3,3,4,u1,2.0,x,55.5,flat", "d", 1000, 5, 10, "u1", 0, 0.0, None, 8),
    ("d,1000,5,10,3,3,4,u1,,x,55.5,flat", "d", 1000, 5, 10, "u1", 0, 0.0, None, 8),
    ("d,1000,5,10,3,3,4,u1,2,x,nan,flat", "d", 1000, 5, 10, "u1", 2, 0.0, None, 10),
    ("d,1000,5,10,3,3,4,u1,2,x,55.5,", "d", 1000, 5, 10, "u1", 2, 55.5, None, 11),
    ("d,1000,5,10,3,3,4", "d", 1000, 5, 10, None, 0, 0.0, None, 7),
    ("d,1000,5,10,3,3,4,,2,x,55.5,flat", "d", 1000, 5, 10, "", 2, 55.5, "flat", None),
    ("d,1000,5,10.0,3,3,4,u1,2,x,55.5,flat", "d", 1000, 5, 0, None, 0, 0.0, None, 3),
    ("d, 1000,5,10,3,3,4,u1,2,x,55.5,flat", "d", 0, 0, 0, None, 0, 0.0, None, 1),
    ("date,timestamp,energy,power", "date", 0, 0, 0, None, 0, 0.0, None, 1),
    ("", "", 0, 0, 0, None, 0, 0.0, None, 1),
    (",,,", None, 0, 0, 0, None, 0, 0.0, None, 0),
    ("d,+7,5,-10,3,3,4,u1,3,x, 1e2 ,flat", "d", 7, 5, -10, "u1", 3, 100.0, "flat", None),
    ("d,1000,5,10,3,3,4,u1,3,x,NaN,flat", "d", 1000, 5, 10, "u1", 3, float("nan"), "flat", None),
    ("d,99999999999999999999,5,10", "d", 0, 0, 0, None, 0, 0.0, None, 1),
    ("d,1000,5,10,3,3,4,u1,3000000000,x,1.5,flat", "d", 1000, 5, 10, "u1", 0, 0.0, None, 8),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a:
        return b != b
    return a == b


def test_positional_parse_vectors(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PARSE_CASES)], "seq long, value string")
    rows = {r["seq"]: r for r in parse_readings(df, keep=["seq"]).collect()}
    for i, case in enumerate(PARSE_CASES):
        r = rows[i]
        got = (r["date"], r["ts_ms"], r["energy"], r["power"], r["user_id"], r["number_of_people"],
               r["square_meters"], r["home_type"], r["failed_at"])
        assert all(_same(g, w) for g, w in zip(got, case[1:])), (case[0], got)


def test_average_job_ignores_home_type(spark):
    df = spark.createDataFrame([(1, "d,1000,5,10,3,3,4,u1,2,x,55.5,")], "seq long, value string")
    r = parse_readings(df, keep=["seq"], with_home_type=False).first()
    assert r["failed_at"] is None and r["home_type"] is None and r["square_meters"] == 55.5


WINDOW_INPUT = [(1, "a", 0, 10), (2, "a", 4000, 30), (3, "a", 239999, 11), (4, "a", 2000, 30),
                (5, "b", 1000, -3), (6, "b", 3000, -4), (7, "a", 240000, 7)]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id string, ts_ms long, power long").withColumn(
        "date", F.lit("d"))


def test_window_average_and_peak_vectors(spark):
    r = _readings(spark, WINDOW_INPUT)
    avg = {(x["household_key"], x["window_start_ms"]): (x["avg_power"], x["ts_ms"])
           for x in window_average(r).collect()}
    assert avg == {("a", 0): (20, 2000), ("a", 240000): (7, 240000), ("b", 0): (-3, 3000)}
    peak = {(x["household_key"], x["window_start_ms"]): (x["power"], x["ts_ms"], x["window_end_ms"])
            for x in window_peak(r).collect()}
    assert peak == {("a", 0): (30, 4000, 240000), ("a", 240000): (7, 240000, 480000),
                    ("b", 0): (-3, 1000, 240000)}


def test_negative_times_round_down(spark):
    r = _readings(spark, [(1, "a", -1, 5), (2, "a", -240000, 6), (3, "a", -240001, 7)])
    starts = sorted(x["window_start_ms"] for x in window_average(r).collect())
    assert starts == [-480000, -240000]


def test_user_id_from_file_names(spark):
    names = ["007.csv", "a.b.csv", "u 1+x.csv", "x.CSV", "x.csv.bak", "household-information.csv",
             "é (1).csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r["file_name"]: (r["a"], r["u"]) for r in
           df.select("file_name", accepted_export().alias("a"), user_id_from_file().alias("u")).collect()}
    assert got == {"007.csv": (True, "007"), "a.b.csv": (True, "a.b"), "u 1+x.csv": (True, "u 1+x"),
                   "x.CSV": (False, None), "x.csv.bak": (False, None),
                   "household-information.csv": (False, None), "é (1).csv": (True, "é (1)")}


def test_latency_lines_numbered_in_line_order(spark):
    # made-up log lines for the test
    lines = [("f", 1, " 4.5 "), ("f", 2, "timeout"), ("f", 3, "3\r"), ("f", 4, ""), ("f", 5, "NaN"),
             ("g", 1, "-2e1")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = sorted((r["file_name"], r["message_number"], r["latency_ms"]) for r in parse_latency_lines(df).collect())
    assert got[:2] == [("f", 1, 4.5), ("f", 2, 3.0)]
    assert got[2][:2] == ("f", 3) and got[2][2] != got[2][2]
    assert got[3] == ("g", 1, -20.0)


def test_result_lines_layouts(spark):
    # made-up result lines for the test
    lines = [("avg-1.csv", 1, "d, u1,1000,20\r"), ("peak-1.csv", 1, "d,null,1000,30, 0, 240000"),
             ("avg-1.csv", 2, "d,u1,10"), ("avg-1.csv", 3, ""), ("avg-1.csv", 4, "d,u1,1.5,20")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {(r["file_name"], r["line_no"]): r for r in parse_result_lines(df).collect()}
    a = got[("avg-1.csv", 1)]
    assert (a["kind"], a["user_id"], a["ts_ms"], a["value"], a["window_start_ms"]) == ("average", "u1", 1000, 20, None)
    p = got[("peak-1.csv", 1)]
    assert (p["kind"], p["user_id"], p["window_start_ms"], p["window_end_ms"]) == ("peak", None, 0, 240000)
    for key in [("avg-1.csv", 2), ("avg-1.csv", 3), ("avg-1.csv", 4)]:
        assert got[key]["kind"] is None and got[key]["date"] is None


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    r = _readings(spark, WINDOW_INPUT * 3)
    base = sorted(window_average(r).collect())
    assert sorted(window_average(r.repartition(partitions)).collect()) == base


def test_value_buckets_never_decrease(spark):
    from meterflow.operators.ordered import with_value_bucket
    values = [float("-inf"), -1e300, -5.0, -1.0, -0.5, -1e-300, 0.0, 1e-300, 0.5, 1.0, 1.0000001,
              2.0 - 1e-15, 2.0, 3.0, 7.999999, 8.0, 1e300, float("inf"), float("nan")]
    values += [float(x) for x in range(-3000, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r["v"], r["_bucket"]) for r in with_value_bucket(df, "v").collect()]
    ordered = sorted(got, key=lambda t: (t[0] != t[0], t[0]))
    buckets = [b for _, b in ordered]
    assert buckets == sorted(buckets)
