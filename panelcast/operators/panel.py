"""The panel: gap-free daily series, one per area, in long form.

``panel(day DATE, area STRING, n BIGINT)`` has one row per calendar day and
area. It is built from sparse counts by generating each area's calendar with
``sequence`` and left-joining the counts on (day, area), so its size is days
x areas whatever the number of incidents. Everything here is keyed by (day, area) or by area;
the window operators partition by area, and a series holds one row per
calendar day, so no task ever holds more than one calendar's worth of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import GRAINS, numeric_key_order

UNKNOWN_AREA = "0"


def count_bounds(counts: DataFrame, day: str = "day") -> tuple[dt.date, dt.date] | None:
    """Least and greatest day of a counts table (one small aggregate)."""
    row = counts.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def calendar_grid(areas: DataFrame, lo: dt.date, hi: dt.date, area: str = "area") -> DataFrame:
    """Every day from lo to hi (both included) for every row of ``areas``.

    The calendar is generated per area by ``explode(sequence(lo, hi))``, so
    the grid is produced in parallel over the areas and no join is needed.
    """
    if hi < lo:
        return areas.select(F.lit(None).cast("date").alias("day"), F.col(area)).limit(0)
    days = F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")
    return areas.select(days, F.col(area).alias("area"))


def densify(counts: DataFrame, bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Sparse counts to the panel.

    The calendar spans ``bounds`` (default: the counts' own first and last
    day, NULL-area rows included, so they can stretch it). Areas are the
    non-NULL areas of the counts, '0' included. Missing days get n = 0 and
    NULL-area counts are dropped. Running it on its own output changes
    nothing.

    The counts are read twice (for the area list and for the join), so pass
    them materialised, e.g. checkpointed: they have at most one row per
    (day, area), however many incidents there were. The calendar grid is
    generated per area and left-joined to the counts on (day, area).
    """
    if bounds is None:
        bounds = count_bounds(counts)
    known = counts.where(F.col("area").isNotNull())
    if bounds is None:
        return known.select("day", "area", F.col("n").cast("long"))
    grid = calendar_grid(known.select("area").distinct(), *bounds)
    return (grid.join(known, ["day", "area"], "left")
            .select("day", "area", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def valid_panel(panel: DataFrame) -> DataFrame:
    """The modelled series: the panel without the unknown area '0'."""
    return panel.where(F.col("area") != UNKNOWN_AREA)


def last_day(panel: DataFrame) -> dt.date | None:
    row = panel.agg(F.max("day").alias("d")).first()
    return row["d"] if row else None


def trailing_days(panel: DataFrame, end: dt.date, length: int) -> DataFrame:
    """Rows with area not '0' and end - (length - 1) <= day <= end."""
    start = end - dt.timedelta(days=length - 1)
    return valid_panel(panel).where(F.col("day").between(F.lit(start), F.lit(end)))


def year_slice(panel: DataFrame, year: int) -> DataFrame:
    """One calendar year, written as a date range so it reaches the scan."""
    return panel.where(F.col("day").between(F.lit(dt.date(year, 1, 1)),
                                            F.lit(dt.date(year, 12, 31))))


def one_series(panel: DataFrame, area: str) -> DataFrame:
    """One area's rows with ``pos``, the 0-based position of the day."""
    pos = F.row_number().over(Window.orderBy("day")) - 1
    return panel.where(F.col("area") == area).select("day", "n", pos.cast("int").alias("pos"))


def series_count(panel: DataFrame) -> DataFrame:
    return valid_panel(panel).agg(
        F.countDistinct("area").cast("long").alias("n_series"),
        F.countDistinct("day").cast("long").alias("n_days"))


def area_index(panel: DataFrame) -> DataFrame:
    """Areas other than '0' numbered in numeric order (the model's series
    axis). The window runs over the distinct areas only."""
    areas = valid_panel(panel).select("area").distinct()
    idx = F.row_number().over(Window.orderBy(numeric_key_order(F.col("area")))) - 1
    return areas.select("area", idx.cast("int").alias("area_idx"))


def area_minmax(panel: DataFrame) -> DataFrame:
    """Least and greatest daily count per area over all history, quiet days
    included, without area '0'."""
    return valid_panel(panel).groupBy("area").agg(
        F.min("n").cast("long").alias("lo"), F.max("n").cast("long").alias("hi"))


def zero_day_share(panel: DataFrame) -> DataFrame:
    return valid_panel(panel).groupBy("area").agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.count_if(F.col("n") == 0).cast("long").alias("zero_days"),
        F.sum("n").cast("long").alias("total"),
    ).withColumn("mean_n", F.col("total") / F.col("n_days"))


def count_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per area.

    ``percentile_approx`` keeps a bounded quantile summary per area and merges
    partial summaries, so it never sorts or gathers a whole series; its rank
    error is at most T / accuracy.
    """
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (valid_panel(panel).groupBy("area").agg(q.alias("q"))
            .select("area", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def pivot_wide(panel: DataFrame, areas: list[str] | None = None) -> DataFrame:
    """One row per day and one column per area, areas in numeric order.

    The area list is the set of distinct keys (one row per series, not per
    incident); passing it avoids the extra job Spark runs to find it.
    """
    if areas is None:
        areas = [r["area"] for r in panel.select("area").distinct()
                 .orderBy(numeric_key_order(F.col("area"))).collect()]
    return (panel.groupBy("day").pivot("area", areas).agg(F.first("n"))
            .orderBy("day"))


def check_panel(panel: DataFrame) -> DataFrame:
    """Problems that make a panel unfit to store: NULL fields, repeated
    (day, area), counts that are not whole or are negative. One row per
    problem kind found, with how many rows have it."""
    n = F.col("n").cast("double")
    per_key = panel.groupBy("day", "area").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("day").isNull() | F.col("area").isNull() | F.col("n").isNull()).alias("nulls"),
        F.count_if(n.isNotNull() & ((n != F.floor(n)) | (n < 0) | F.isnan(n))).alias("bad_n"),
    )
    totals = per_key.agg(
        F.sum(F.when(F.col("rows") > 1, F.col("rows"))).alias("duplicate_key"),
        F.sum("nulls").alias("null_field"),
        F.sum("bad_n").alias("bad_count"),
    )
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("problem"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("rows"))
        for k in ("duplicate_key", "null_field", "bad_count")])).alias("p"))
    return stacked.select("p.*").where(F.col("rows") > 0)


def whole_periods(panel: DataFrame, unit: str) -> DataFrame:
    """The panel summed per period, ``day`` being its first day. ``unit`` is 'day',
    'week' or 'month'; periods that the calendar covers only in part are left out."""
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}[unit]
    return (panel.groupBy(GRAINS[unit](F.col("day")).alias("start"), "area")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))
            .where(F.col("days") == F.datediff(F.col("start") + F.expr(step), F.col("start")))
            .select(F.col("start").alias("day"), "area", "n"))
