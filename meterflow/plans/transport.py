"""Round trip of the message log through the feed transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.common import prepare
from meterflow.session import new_run_dir
from meterflow.sinks.feeds import FileTransport
from meterflow.sources.tables import read_messages


def topic_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every message to its topic in seq order through the file transport
    and reads all topics back from the earliest offset: topic, offset, value."""
    prepare(spark)
    transport = FileTransport(f"{new_run_dir(spark, 'topic-round-trip')}/feeds")
    transport.publish(read_messages(spark, tables_dir))
    return transport.read(spark)


# Reference SQL (DuckDB): offsets are positions in seq order within each topic.
TOPIC_ROUND_TRIP_SQL = """
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY seq) - 1 AS offset, value FROM meter_messages"""
