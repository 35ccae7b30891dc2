"""Look-back windows, time-ordered splits and per-series scaling.

The panel is partitioned by area once and ordered by day; the sliding
window, the position in the series and the series length all come from
that one exchange. A series has one row per calendar day, so a task holds at
most one calendar's worth of rows per area however many incidents there are.
Windows are only correct on a gap-free series, which the panel guarantees.

Split rule, per area with m samples: f = floor(m * train_share) and
n_val = ceil(val_share * f), both in binary floating point; idx < f - n_val
is 'train', idx < f is 'validation', the rest 'test'.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import area_index, valid_panel

log = logging.getLogger("panelcast")

# Series lists up to this many areas are broadcast to the samples.
MAX_BROADCAST_SERIES = 100_000

TRAIN_SHARE = 0.9
VAL_SHARE = 0.2


def _by_area() -> Window:
    return Window.partitionBy("area").orderBy("day")


def lookback_windows(panel: DataFrame, length: int = 7) -> DataFrame:
    """Samples ``(area, day, idx, x, y)``: for each position i >= L of an
    area's series, x = the L values before it (oldest first, as doubles),
    y = the value at i and day its day; idx = i - L."""
    w = _by_area()
    value = F.col("n").cast("double")
    framed = panel.select(
        "area", "day", value.alias("v"),
        (F.row_number().over(w) - 1).alias("i"),
        F.collect_list(value).over(w.rowsBetween(-length, -1)).alias("x"),
    )
    return framed.where(F.col("i") >= length).select(
        "area", "day", (F.col("i") - length).cast("long").alias("idx"), "x",
        F.col("v").alias("y"))


def _sample_count() -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy("area"))


def fit_count(m: Column, train_share: float = TRAIN_SHARE) -> Column:
    return F.floor(m.cast("double") * F.lit(float(train_share)))


def val_count(f: Column, val_share: float = VAL_SHARE) -> Column:
    return F.ceil(F.lit(float(val_share)) * f.cast("double"))


def holdout_split(samples: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """'fit' for the first floor(m * share) samples of each area, else 'test'."""
    f = fit_count(_sample_count(), train_share)
    return samples.withColumn("split", F.when(F.col("idx") < f, "fit").otherwise("test"))


def split_of(idx: Column, m: Column, train_share: float = TRAIN_SHARE, val_share: float = VAL_SHARE) -> Column:
    """The split of sample ``idx`` among an area's ``m`` samples."""
    fit = fit_count(m, train_share)
    return (F.when(idx < fit - val_count(fit, val_share), "train")
            .when(idx < fit, "validation").otherwise("test"))


def assign_splits(samples: DataFrame, train_share: float = TRAIN_SHARE,
                  val_share: float = VAL_SHARE) -> DataFrame:
    """Time-ordered train / validation / test split per area (about 72/18/10)."""
    with_m = samples.withColumn("_m", _sample_count())
    return with_m.withColumn("split", split_of(F.col("idx"), F.col("_m"), train_share, val_share)).drop("_m")


def fit_scaler(panel: DataFrame, length: int = 7, train_share: float = TRAIN_SHARE,
               val_share: float = VAL_SHARE) -> DataFrame:
    """Least and greatest x[pos] per (area, pos) over train samples only.

    In k train windows that follow each other, position p takes the values p to
    p + k - 1 of the series, so the ranges come from the series itself. It is cut
    into blocks of k values; such a stretch is the end of one block and the
    beginning of the next, and running ranges within the blocks cover both. The
    work grows with the series and not with the window length. Areas without a
    train sample have no rows.
    """
    fit = fit_count(_sample_count() - length, train_share)
    series = panel.select("area", F.col("n").cast("double").alias("v"),
                          (F.row_number().over(_by_area()) - 1).alias("i"),
                          (fit - val_count(fit, val_share)).cast("int").alias("k"))
    used = series.where((F.col("k") > 0) & (F.col("i") < F.col("k") + length - 1))
    blocks = used.withColumn("block", F.floor(F.col("i") / F.col("k")))
    running = Window.partitionBy("area", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to, onwards = running.orderBy("i"), running.orderBy(F.desc("i"))
    ranged = blocks.select("area", "i", "k", *[
        f("v").over(w).alias(name) for f, w, name in (
            (F.min, onwards, "lo_from"), (F.max, onwards, "hi_from"), (F.min, up_to, "lo_to"), (F.max, up_to, "hi_to"))])
    begins = ranged.where(F.col("i") < length).select(
        "area", F.col("i").alias("pos"), F.col("lo_from").alias("lo"), F.col("hi_from").alias("hi"))
    ends = ranged.where(F.col("i") >= F.col("k") - 1).select(
        "area", (F.col("i") - F.col("k") + 1).alias("pos"), F.col("lo_to").alias("lo"), F.col("hi_to").alias("hi"))
    return begins.unionByName(ends).groupBy("area", "pos").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def scaler_arrays(scaler: DataFrame) -> DataFrame:
    """Scaler rows folded to one row per area with ``lo`` and ``hi`` arrays
    in position order (L entries each)."""
    folded = scaler.groupBy("area").agg(
        F.array_sort(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_s"))
    return folded.select("area",
                         F.transform("_s", lambda s: s["lo"]).alias("lo"),
                         F.transform("_s", lambda s: s["hi"]).alias("hi"))


def scale_array(x: Column, lo: Column, hi: Column) -> Column:
    """(x[p] - lo[p]) / (hi[p] - lo[p]) per position; a zero range divides
    by 1 and nothing is clipped."""
    return F.transform(x, lambda v, p: (v - lo[p]) / F.when(hi[p] == lo[p], F.lit(1.0))
                       .otherwise(hi[p] - lo[p]))


def scale_windows(samples: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add ``x_scaled``; areas without a scaler (no train samples) drop out.
    The scaler is small (areas x L values); AQE broadcasts it when it fits."""
    arrays = scaler_arrays(scaler)
    joined = samples.join(arrays, "area", "inner")
    return joined.withColumn("x_scaled", scale_array(F.col("x"), F.col("lo"), F.col("hi"))) \
        .drop("lo", "hi")


def training_set(panel: DataFrame, length: int = 7, train_share: float = TRAIN_SHARE,
                 val_share: float = VAL_SHARE) -> tuple[DataFrame, DataFrame]:
    """Samples with splits and scaled windows from a panel (area '0' left
    out), and the per-position scaler. Returns (samples, scaler)."""
    samples = assign_splits(lookback_windows(valid_panel(panel), length), train_share, val_share)
    scaler = fit_scaler(valid_panel(panel), length, train_share, val_share)
    scaled = scale_windows(samples, scaler).select(
        "area", "day", "idx", "x", "x_scaled", "y", "split")
    return scaled, scaler


def skipped_areas(panel: DataFrame, scaler: DataFrame, length: int) -> DataFrame:
    """Areas with samples but no train sample: they cannot be scaled."""
    return (panel.groupBy("area").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > length)
            .join(scaler, "area", "left_anti").select("area"))


def naive_errors(samples: DataFrame, length: int | None = None) -> DataFrame:
    """Per-area mean |y - x[L-1]| on test samples, with the test count."""
    last = F.element_at("x", -1) if length is None else F.get(F.col("x"), length - 1)
    test = samples.where(F.col("split") == "test")
    return test.groupBy("area").agg(
        F.avg(F.abs(F.col("y") - last)).alias("naive"),
        F.count(F.lit(1)).cast("long").alias("n_test"))


def naive_mae(samples: DataFrame) -> DataFrame:
    """The naive forecast's error: mean over areas of the per-area MAE."""
    per_area = naive_errors(samples)
    return per_area.agg(F.avg("naive").alias("naive_mae"),
                        F.coalesce(F.sum("n_test"), F.lit(0)).cast("long").alias("n_test"))


def latest_window(panel: DataFrame, length: int, end: dt.date) -> DataFrame:
    """Per area (not '0'): the values of days end-L+1..end, oldest first, as
    doubles; areas whose panel lacks any of those days give no row. Each
    group holds at most L rows."""
    start = end - dt.timedelta(days=length - 1)
    recent = valid_panel(panel).where(F.col("day").between(F.lit(start), F.lit(end)))
    folded = recent.groupBy("area").agg(
        F.array_sort(F.collect_list(F.struct("day", F.col("n").cast("double").alias("v")))).alias("_w"))
    return (folded.where(F.size("_w") == length)
            .select("area", F.lit(end).alias("end_day"),
                    F.transform("_w", lambda s: s["v"]).alias("window")))


def scale_by_history(windows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Scale each area's window by that area's all-history (lo, hi), matched
    by key; a zero range divides by 1."""
    joined = windows.join(ranges, "area", "inner")
    lo, hi = F.col("lo").cast("double"), F.col("hi").cast("double")
    rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return joined.select("area", "end_day",
                         F.transform("window", lambda v: (v - lo) / rng).alias("scaled"))


class UnalignedSeriesError(ValueError):
    """Areas do not share the same sample days, so they cannot be stacked."""


def stack_series(samples: DataFrame, panel: DataFrame, length: int) -> DataFrame:
    """Per target day: the areas in numeric order, the L x K window matrix
    (oldest day first, areas along the inner axis) and the K targets.

    A row holds L x K values, so this is an export for a modest number of
    series; fails when areas have different sample days.
    """
    idx = area_index(panel)
    k = idx.count()
    check = (samples.groupBy("day").agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") != k).limit(1).collect())
    if check:
        raise UnalignedSeriesError(
            f"day {check[0]['day']} has samples for {check[0]['k']} of {k} areas")
    keyed = F.broadcast(idx) if k <= MAX_BROADCAST_SERIES else idx
    per_day = (samples.join(keyed, "area")
               .groupBy("day")
               .agg(F.array_sort(F.collect_list(F.struct("area_idx", "area", "x", "y"))).alias("_s")))
    return per_day.select(
        "day",
        F.transform("_s", lambda s: s["area"]).alias("areas"),
        F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                    lambda p: F.transform("_s", lambda s: s["x"][p])).alias("x"),
        F.transform("_s", lambda s: s["y"]).alias("y"),
    )


def recursive_mean_forecast(windows: DataFrame, horizon: int) -> DataFrame:
    """Recursive forecast with the window mean as a stand-in model.

    The whole recursion of one area runs inside one ``aggregate`` over the
    horizon: predict the mean, append it, drop the oldest value. One output
    row per (area, future day).
    """
    if horizon <= 0:
        return windows.select("area", F.lit(None).cast("date").alias("day"),
                              F.lit(None).cast("int").alias("horizon"),
                              F.lit(None).cast("double").alias("prediction")).limit(0)

    def step(acc, _):
        w = acc["w"]
        mean = F.aggregate(w, F.lit(0.0), lambda a, b: a + b) / F.size(w)
        return F.struct(F.slice(F.concat(w, F.array(mean)), 2, F.size(w)).alias("w"),
                        F.concat(acc["p"], F.array(mean)).alias("p"))

    init = F.struct(F.col("window").alias("w"), F.array().cast("array<double>").alias("p"))
    run = windows.select("area", "end_day",
                         F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["p"]
                         .alias("preds"))
    out = run.select("area", "end_day", F.posexplode("preds").alias("h", "prediction"))
    return out.select("area", F.date_add("end_day", F.col("h") + 1).alias("day"),
                      (F.col("h") + 1).cast("int").alias("horizon"), "prediction")
