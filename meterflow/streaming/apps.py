"""Command-line entry points of the live jobs.

    python -m meterflow.streaming.apps live --source DIR --output DIR \
        [--window "4 minutes"] [--delay "0 seconds"] [--console] [--trigger "601 seconds"] [--once]

``live`` computes averages and peaks and keeps the bad lines, in one query; its tables are
read with :func:`meterflow.streaming.live.live_tables`. ``average`` and ``peak`` compute one
of the two, into ``<output>/results`` (Parquet) and ``<output>/lines`` (text), with
``--quarantine`` also ``<output>/quarantine``. The source is a folder of message files (seq,
topic, arrived_at, value) or, for ``live``, with ``--brokers`` the nine household feeds of a
broker. The checkpoint defaults to ``<output>/checkpoint``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from meterflow.session import apply_settings
from meterflow.streaming import jobs, live
from meterflow.streaming.sources import broker_message_stream, message_file_stream

_UNITS_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}


def duration_ms(text: str) -> int:
    """'4 minutes' -> 240000."""
    amount, unit = text.split()
    return int(float(amount) * _UNITS_MS[unit.rstrip("s")])


def start_live_job(spark: SparkSession, kind: str, source: str, output: str,
                   window: str = "4 minutes", delay: str = "0 seconds",
                   checkpoint: str | None = None, brokers: str | None = None,
                   console: bool = False, once: bool = False, quarantine: bool = False,
                   interval: str = live.DEFAULT_INTERVAL):
    """Start the ``live`` job, or the ``average`` or ``peak`` job alone; returns the started queries."""
    apply_settings(spark)
    size = duration_ms(window)
    if kind == "live":
        order = live.FEED_ORDER if brokers else live.LOG_ORDER
        stream = broker_message_stream(spark, brokers) if brokers else message_file_stream(spark, source)
        return [live.start_live_results(
            stream, live.live_tables(spark, output, order), checkpoint or f"{output}/checkpoint", order, size, delay,
            console, {"availableNow": True} if once else {"processingTime": interval})]
    if brokers:
        raise ValueError("feeds of a broker are read by the live job")

    def messages():
        return message_file_stream(spark, source)

    build = jobs.average_stream if kind == "average" else jobs.peak_stream
    line = jobs.AVERAGE_LINE if kind == "average" else jobs.PEAK_LINE
    trigger = {"availableNow": True} if once else {"processingTime": interval}
    ckpt = checkpoint or f"{output}/checkpoint"
    out = jobs.JobOutput(f"{output}/results", f"{ckpt}/results", f"{output}/lines")
    queries = [jobs.start_windowed_job(build(messages(), size, delay), out, line=line,
                                       console=console, trigger=trigger)]
    if quarantine:
        queries.append(jobs.start_table_job(jobs.quarantine_stream(messages(), kind == "peak"),
                                            f"{output}/quarantine", f"{ckpt}/quarantine", trigger))
    return queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("kind", choices=["live", "average", "peak"])
    parser.add_argument("--source", help="folder of message files")
    parser.add_argument("--brokers", help="broker bootstrap servers instead of a folder")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint")
    parser.add_argument("--window", default="4 minutes")
    parser.add_argument("--delay", default="0 seconds")
    parser.add_argument("--console", action="store_true", help="also print every result")
    parser.add_argument("--trigger", default=live.DEFAULT_INTERVAL, help="time between two micro-batches")
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    parser.add_argument("--quarantine", action="store_true", help="also write bad lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"meterflow-{args.kind}").getOrCreate()
    queries = start_live_job(spark, args.kind, args.source, args.output, args.window, args.delay,
                             args.checkpoint, args.brokers, args.console, args.once,
                             args.quarantine, args.trigger)
    # whichever ends first is noticed, and its failure ends the program
    while any(q.isActive for q in queries):
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
