"""Column expressions shared by the operators: dates, coordinates and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed through the optimizer like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: str | Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ (no time zone is involved)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def week_start(day: Column) -> Column:
    """Monday on or before the day (ISO weeks)."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """First day of the calendar month of the day."""
    return F.trunc(day, "month")


GRAINS = {"day": lambda d: d, "week": week_start, "month": month_start}


#: Decimal text; Spark's own cast also takes suffixes such as in ``1.5d``.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_or_null(text: Column) -> Column:
    """Decimal text to DOUBLE, anything else to NULL."""
    return F.when(text.cast("string").rlike(DECIMAL), text.try_cast("double"))


def coord_or_null(text: str | Column) -> Column:
    """Coordinate text to DOUBLE for locating: NULL, any text but a decimal
    number and a number beyond the range of DOUBLE give NULL, meaning "no point"."""
    value = decimal_or_null(F.col(text) if isinstance(text, str) else text)
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def number_or_null(text: str | Column) -> Column:
    """Coordinate text as a reader is shown it: decimal text and 'NaN' to
    DOUBLE, anything else to NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.cast("string") == "NaN", F.lit(float("nan"))).otherwise(decimal_or_null(c))


def coord_strict(text: str | Column) -> Column:
    """Coordinate text to DOUBLE where any text other than a decimal number or
    'NaN' fails the job (NULL stays NULL)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(c.cast("string") == "NaN", F.lit(float("nan")))
        .when(decimal_or_null(c).isNull(),
              F.raise_error(F.concat(F.lit("not a coordinate: "), c)).cast("double"))
        .otherwise(decimal_or_null(c)))


def numeric_key_order(key: str | Column) -> Column:
    """Sort key putting whole-number keys in numeric order ('2' before '10')
    and every other key after them in text order."""
    c = F.col(key) if isinstance(key, str) else key
    num = c.try_cast("long")
    return F.struct(num.isNull().alias("not_numeric"), num.alias("num"), c.alias("text"))


def finite(c: Column) -> Column:
    """True when a DOUBLE is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
