"""Periods of steady level in each area's daily counts.

An area is one group of at most one row per calendar day, however many incidents
there are, and its best division is found in the task that holds it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def best_periods(values: np.ndarray, periods: int, shortest: int) -> list[int]:
    """Where each period begins, and the length of the series at the end, so that
    the squared distances from the periods' means have the least sum.

    That sum is least where the squared sums of the periods, each divided by the
    period's length, add up to the most. The best division up to each day into
    one period more follows from those into one less."""
    n, sums = len(values), np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    days = np.arange(n + 1)
    gain = np.where(days >= shortest, sums**2 / np.maximum(days, 1), -np.inf)
    begins = []
    for number in range(2, periods + 1):
        longer, begin = np.full(n + 1, -np.inf), np.zeros(n + 1, int)
        for end in range(number * shortest, n + 1) if number < periods else [n]:
            starts = slice((number - 1) * shortest, end - shortest + 1)
            total = gain[starts] + (sums[end] - sums[starts]) ** 2 / (end - days[starts])
            begin[end] = starts.start + int(np.argmax(total))
            longer[end] = total[begin[end] - starts.start]
        gain = longer
        begins.append(begin)
    edges = [n]
    for begin in reversed(begins):
        edges.append(int(begin[edges[-1]]))
    return [0, *reversed(edges)]


def level_shifts(series: DataFrame, periods: int = 4, shortest: int = 365) -> DataFrame:
    """``area, period, first_day, last_day, mean_n, total_error`` for the division
    of each area's days into ``periods`` of at least ``shortest`` days with the
    least total of squared distances from the periods' means. ``series`` has one
    row ``area, day, n`` per area and day; areas with too few days have no rows."""

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values, day = rows["n"].to_numpy(np.float64), rows["day"].to_numpy()
        edges = best_periods(values, periods, shortest) if len(values) >= periods * shortest else [0]
        parts = [values[a:b] for a, b in zip(edges[:-1], edges[1:])]
        error = float(sum(((part - part.mean()) ** 2).sum() for part in parts))
        return pd.DataFrame([(rows["area"].iloc[0], i + 1, day[edges[i]], day[edges[i + 1] - 1], part.mean(), error) for i, part in enumerate(parts)],
                            columns=["area", "period", "first_day", "last_day", "mean_n", "total_error"])

    return series.select("area", "day", "n").groupBy("area").applyInPandas(
        divide, "area string, period int, first_day date, last_day date, mean_n double, total_error double")
