"""Layouts of the stored tables, the raw CSV files and the job outputs."""

from pyspark.sql import types as T

# One line of a feed: the position in the log, the feed, the broker time and the text.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# One data line of a raw meter export, with the name of the file it came from.
EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("energy", T.LongType()),
    T.StructField("power", T.LongType()),
    T.StructField("power1", T.LongType()),
    T.StructField("power2", T.LongType()),
    T.StructField("power3", T.LongType()),
    T.StructField("unknown", T.StringType()),
])

# The positional columns of a raw export CSV file (its first line is a header).
RAW_EXPORT_CSV = T.StructType([f for f in EXPORTS.fields if f.name != "file_name"])

# The household dimension.
HOUSEHOLD_INFO = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("number_of_people", T.LongType()),
    T.StructField("info_extra", T.StringType()),
    T.StructField("square_meters", T.DoubleType()),
    T.StructField("home_type", T.StringType()),
])

# Lines of stored text files (result files, latency logs).
FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Lines of the files on the meter devices' SD cards.
DEVICE_LINES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A reading after positional parsing of a message line.
PARSED_COLUMNS = ["date", "ts_ms", "energy", "power", "user_id", "number_of_people",
                  "square_meters", "home_type", "failed_at"]

# Merged readings: the reduced export columns and then the household attributes.
READING_COLUMNS = ["user_id", "date", "ts_ms", "energy", "power", "power1", "power2", "power3"]
ATTRIBUTE_COLUMNS = ["number_of_people", "info_extra", "square_meters", "home_type"]
MERGED_COLUMNS = READING_COLUMNS + ATTRIBUTE_COLUMNS

# Feed records, the same from a broker and from the file transport.
FEED_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
])
