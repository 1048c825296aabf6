"""Writers, readers and the live jobs' entry point, on small and stored tables."""

import os
import tempfile

from meterflow.plans import exports, outputs
from meterflow.sources import files
from tests.conftest import data_dir, rows_of

ODD = "odd"


def _tmp():
    return tempfile.mkdtemp(prefix="meterflow-out-")


def test_ingest_rerun_leaves_table_unchanged(spark):
    d, out = data_dir(ODD), _tmp()
    outputs.write_export_ingest(spark, d, out)
    first = rows_of(spark.read.parquet(out))
    outputs.write_export_ingest(spark, d, out)
    assert rows_of(spark.read.parquet(out)) == first
    assert len(first) == exports.export_ingest(spark, d).count()


def test_results_upsert_is_idempotent(spark):
    d = data_dir(ODD)
    once = outputs.upsert_results(spark, d, None).persist()
    twice = outputs.upsert_results(spark, d, once)
    assert rows_of(twice) == rows_of(once)


def test_raw_export_and_line_readers(spark):
    folder = _tmp()
    # made-up export files, a note and the dimension file in one folder
    rows = "date,timestamp,energy,power,p1,p2,p3,status\n" \
           "2019-12-24 00:00:01.000,1577145601000,5,10,3,3,4,ok\n" \
           "2019-12-24T00:00:03.000,1577145603000,6,11,3,3,5,\n"
    for name in ["007.csv", "a.b.csv"]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(rows)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an export\n")
    with open(os.path.join(folder, "household-information.csv"), "w") as fh:
        fh.write("userId,people,extra,sqm,type\n007,2,x,50.5,flat\n")
    raw = files.read_raw_exports(spark, folder)
    assert sorted(r["file_name"] for r in raw.collect()) == ["007.csv", "007.csv", "a.b.csv", "a.b.csv"]
    first = raw.where("file_name = '007.csv' AND energy = 5").first()
    assert first["power"] == 10 and first["unknown"] == "ok"
    lines = files.read_lines(spark, folder)
    assert lines.count() == 5  # two data lines in each export, one in the dimension file
    info = files.read_household_info_csv(spark, os.path.join(folder, "household-information.csv")).first()
    assert info["user_id"] == "007" and info["square_meters"] == 50.5


def test_text_file_readers(spark):
    folder = _tmp()
    # made-up result and latency files
    with open(os.path.join(folder, "avg-1.csv"), "w") as fh:
        fh.write("d, u1,1000,20\r\nd,null,2000,5\n\nd,u2,30")
    with open(os.path.join(folder, "lat.txt"), "w") as fh:
        fh.write(" 4.5 \ntimeout\n3\n")
    from meterflow.plans.results import read_latency_files, read_window_result_files
    res = {r["line_no"]: (r["kind"], r["user_id"], r["value"]) for r in
           read_window_result_files(spark, os.path.join(folder, "avg-1.csv")).collect()}
    assert res == {1: ("average", "u1", 20), 2: ("average", None, 5), 3: (None, None, None),
                   4: (None, None, None)}
    lat = sorted((r["message_number"], r["latency_ms"]) for r in
                 read_latency_files(spark, os.path.join(folder, "lat.txt")).collect())
    assert lat == [(1, 4.5), (2, 3.0)]


def test_keyed_merge_and_corrections(spark):
    from meterflow.sinks.files import merge_keyed
    old = spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "k string, w int, v int")
    new = spark.createDataFrame([("a", 1, 11), ("c", 2, 30)], "k string, w int, v int")
    got = sorted(tuple(r) for r in merge_keyed(old, new, ["k", "w"], []).collect())
    assert got == [("a", 1, 11), ("b", 1, 20), ("c", 2, 30)]
    d = data_dir(ODD)
    from meterflow.plans import lateness, windows
    live = windows.window_average(spark, d)
    fixed = outputs.merge_late_corrections(spark, d, live)
    assert rows_of(fixed) == rows_of(live)  # the batch form already holds every row
    out = _tmp() + "/late"
    outputs.write_late_rows(spark, d, out)
    assert spark.read.parquet(out).count() == lateness.late_row_capture(spark, d).count()


def test_line_source_as_stream(spark):
    folder, out = _tmp(), _tmp()
    # made-up device files: a header and two data lines each, plus a non-csv file
    for name in ["a.csv", "b.csv"]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("date,timestamp\nd,1000\nd,2000\n")
    with open(os.path.join(folder, "c.txt"), "w") as fh:
        fh.write("x\ny\n")
    stream = files.read_lines(spark, folder, streaming=True)
    q = (stream.writeStream.format("parquet").option("path", f"{out}/t")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r["file_name"], r["line"]) for r in spark.read.parquet(f"{out}/t").collect())
    assert got == [("a.csv", "d,1000"), ("a.csv", "d,2000"), ("b.csv", "d,1000"), ("b.csv", "d,2000")]


def test_text_lines_numbered_across_splits(spark):
    folder = _tmp()
    with open(os.path.join(folder, "big.txt"), "w") as fh:
        fh.write("".join(f"{i:06d}\n" for i in range(1, 3001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = files.read_text_lines(spark, os.path.join(folder, "big.txt"))
        got = [(r["line_no"], r["line"]) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, f"{i:06d}") for i in range(1, 3001)]
