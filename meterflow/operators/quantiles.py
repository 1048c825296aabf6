"""Exact lower quantiles per group.

The p-th lower quantile of a group is the smallest value v with at least p% of the
group's values <= v. Values are first counted per (group, value) - a partial
aggregate that collapses repeats before the shuffle - and a running count over each
group's distinct values, cut into value ranges (see
:func:`meterflow.operators.ordered.with_value_bucket`, no extra pass) so that one
group with very many distinct values spans many tasks, then finds the first value
that reaches p%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.ordered import prefix_scan, stored, with_value_bucket


def lower_quantiles(df: DataFrame, by: list[str], value_col: str,
                    percents: dict[str, int], count_col: str | None = None) -> DataFrame:
    """One row per group with one column per name in ``percents`` (name -> percent,
    0 < percent <= 100), plus ``_count``, the number of non-null values.

    ``count_col`` says that ``df`` is :func:`stored`, has one row per group and value, and
    holds there how often each value occurs; it is then not counted and stored again."""
    values = df.where(F.col(value_col).isNotNull())
    if count_col:
        counted = values.select(*by, value_col, F.col(count_col).alias("_c"))
    else:
        counted = stored(values.groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("_c")))
    totals = counted.groupBy(*by).agg(F.sum("_c").alias("_total"))
    cum = prefix_scan(with_value_bucket(counted, value_col), {"_cum": ("sum", "_c")}, value_col, by,
                      inclusive=True, is_stored=True)
    cum = cum.join(totals, by)
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * pct, F.col(value_col))).alias(name)
            for name, pct in percents.items()]
    return cum.groupBy(*by).agg(F.max("_total").alias("_count"), *aggs)
