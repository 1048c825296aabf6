"""meterflow: Spark jobs over household electricity-meter readings.

The package turns raw meter exports and feed message logs into typed readings and
computes per-household power figures over event-time windows, in batch and as
Structured Streaming jobs. Every job is a plain ``DataFrame -> DataFrame`` plan that
Catalyst optimizes; rows never pass through the Spark driver.

Layout:

* ``sources``   readers for the stored tables, CSV exports, text lines and feeds
* ``sinks``     writers for household CSV folders, result lines and feeds
* ``functions`` Column expressions: positional parsing, formatting, keys and times
* ``operators`` reusable DataFrame operators: window aggregates, skew-safe prefix
                scans and numbering, exact quantiles, enrichment joins
* ``plans``     the named queries, each a function of ``(spark, tables_dir)``
* ``streaming`` the live average and peak jobs and the other streaming jobs
"""

__version__ = "0.1.0"
