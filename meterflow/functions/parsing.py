"""Positional parsing of feed message lines into readings.

A message line holds twelve comma-separated fields without quoting: date text,
epoch milliseconds, energy, power, three phase powers, user id, number of people,
free notes, square metres and home type. The live jobs read the fields in the order
0, 1, 2, 3, 7, 8, 10, 11 and stop at the first one that is missing or malformed:
that position becomes ``failed_at``, and it and every later field keep their
defaults (0, 0.0 or null) while the fields before it keep their parsed values.

Splitting follows the usual string-split rule: every comma separates, and empty
fields at the end vanish, so ``",,,"`` has no fields and an empty line has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign and ASCII digits only: no blanks, no fraction, no exponent.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A decimal number with optional surrounding control characters or blanks, an
# optional sign, digits with an optional fraction and exponent, or NaN / Infinity.
DECIMAL_TEXT = (r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
                r"(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z")

# The order in which the jobs read positions: date, timestamp, energy, power, user id,
# people, square metres, home type.
PARSE_ORDER = (0, 1, 2, 3, 7, 8, 10, 11)


def split_fields(line: Column) -> Column:
    """Split a line at every comma, dropping trailing empty fields."""
    # trimming is costly per line; only lines that end in a comma need it
    stripped = F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ",", -1)))


def parse_long(text: Column) -> Column:
    """Strict 64-bit integer parse; null when the text is not a plain integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def parse_int(text: Column) -> Column:
    """Strict 32-bit integer parse, widened to long; null when invalid or empty."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")).cast("long")


def parse_double(text: Column) -> Column:
    """Decimal parse accepting NaN and Infinity; null for 'nan', empty or junk.
    The guard admits only forms that Spark's own cast reads the same way."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_readings(df: DataFrame, value_col: str = "value", with_home_type: bool = True,
                   keep: list[str] | None = None) -> DataFrame:
    """Parse the message lines of ``df`` into readings.

    Output: the ``keep`` columns of ``df``, then date, ts_ms, energy, power, user_id,
    number_of_people, square_meters, home_type and failed_at. Without ``home_type``
    (the average job) that field is always null and never fails.
    """
    keep = list(keep or [])
    # The parsed fields are materialised through a one-row ``inline`` so that the
    # optimizer cannot substitute the parse expressions into later filters and
    # aggregates: every field is split and parsed exactly once per line, and the
    # stage's generated code stays small.
    split = df.select(*keep, split_fields(F.col(value_col)).alias("_f"))

    def f(pos: int) -> Column:
        return F.get(F.col("_f"), pos)

    parsed = split.select(*keep, F.inline(F.array(F.struct(
        F.size("_f").alias("_n"),
        f(0).alias("_p0"),
        parse_long(f(1)).alias("_p1"),
        parse_long(f(2)).alias("_p2"),
        parse_long(f(3)).alias("_p3"),
        f(7).alias("_p7"),
        parse_int(f(8)).alias("_p8"),
        parse_double(f(10)).alias("_p10"),
        f(11).alias("_p11"),
    ))))
    order = PARSE_ORDER if with_home_type else PARSE_ORDER[:-1]
    checks = {0: F.col("_n") >= 1}
    for pos in order[1:]:
        checks[pos] = F.col(f"_p{pos}").isNotNull()
    failed_at = F.coalesce(*[F.when(~checks[pos], F.lit(pos)) for pos in order]).cast("int")
    staged2 = parsed.select("*", failed_at.alias("failed_at"))

    def keep_if_before(pos: int, default) -> Column:
        ok = F.col("failed_at").isNull() | (F.col("failed_at") > pos)
        value = F.col(f"_p{pos}")
        return F.when(ok, value) if default is None else F.when(ok, value).otherwise(default)

    home_type = keep_if_before(11, None) if with_home_type else F.lit(None).cast("string")
    return staged2.select(
        *keep,
        keep_if_before(0, None).alias("date"),
        keep_if_before(1, F.lit(0).cast("long")).alias("ts_ms"),
        keep_if_before(2, F.lit(0).cast("long")).alias("energy"),
        keep_if_before(3, F.lit(0).cast("long")).alias("power"),
        keep_if_before(7, None).alias("user_id"),
        keep_if_before(8, F.lit(0).cast("long")).alias("number_of_people"),
        keep_if_before(10, F.lit(0.0)).alias("square_meters"),
        home_type.alias("home_type"),
        F.col("failed_at"),
    )
