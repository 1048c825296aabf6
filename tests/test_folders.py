"""Folders of CSV files as meters and devices deliver them, with everything that text may hold."""

import csv
import os

import pytest
from meterflow.sources import files

HEADER = ["whatever", "it", "says", "a", "b", "c", "d", "e"]
#: Made-up household ids that are awkward in a file name.
IDS = ["u 1+x", "50%25 [b]", "zähler", " led"]
NOTE = 'said "no", twice,\nthen left '


WRITTEN = ("user_id string, date timestamp, ts_ms long, energy long, power long, power1 long, power2 long, power3 long, "
           "number_of_people long, info_extra string, square_meters double, home_type string")


@pytest.fixture
def folder(tmp_path):
    rows = [["2019-12-24 00:00:01.000", 1577145601000, 5, 10, 3, 3, 4, NOTE], ["24/12/2019 00:03", 1, 1, 1, 1, 1, 1, ""],
            ["2019-12-24T00:00:01", "", "", "", "", "", "", " blanks "], ["", 1, 1, 1, 1, 1, 1, "no date"]]

    def write(name, header, lines):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            csv.writer(out).writerows([header, *lines])

    for name in IDS:
        write(f"{name}.csv", HEADER, rows)
    write("other.CSV", HEADER, rows)
    write("household-information.csv", HEADER[:5], [[IDS[0], 2, NOTE, "NaN", "flat"], [IDS[0], 3, "", "", ""], [" led", 1, "x", 50.5, " Flat"]])
    return str(tmp_path)


@pytest.mark.parametrize("split", [None, "64"])
def test_lines_come_back_unchanged(spark, tmp_path, split):
    lines = ["d,1000\r", "", "  ", "d,2000,,", '"open', "same", "same"] * 20
    os.makedirs(tmp_path / "in")
    for name in ("a.csv", "b c+.csv"):
        (tmp_path / "in" / name).write_text("\n".join(["header", *lines]) + "\n", newline="")
    (tmp_path / "in" / "only-header.csv").write_text("header\n")
    (tmp_path / "in" / "empty.csv").write_text("")
    (tmp_path / "in" / "other.txt").write_text("x\ny\n")
    want = sorted((name, line) for name in ("a.csv", "b c+.csv") for line in lines)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        if split:  # many tasks read pieces of one file
            spark.conf.set(key, split)
        assert sorted(map(tuple, files.read_lines(spark, str(tmp_path / "in")).collect())) == want
        stream = files.read_lines(spark, str(tmp_path / "in"), streaming=True)
        stream.writeStream.format("parquet").option("path", str(tmp_path / "t")).option(
            "checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start().awaitTermination()
        assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "t")).collect())) == want
    finally:
        spark.conf.set(key, before)
