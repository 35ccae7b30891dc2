"""ARIMA and seasonal ARIMA models, one per series.

Each area's daily series is one group, at most one row per calendar day however
many incidents there are, and its models are fitted in the task that holds it.

The one-step errors of a model are the series put through its difference and AR
polynomials and divided by its MA polynomial; errors before the first forecast
are 0. Fourier transforms do the division, so a fit needs no loop over days:
Gauss-Newton steps shrink the sum of squared errors. Since an error is
the value minus its forecast from the days before, the errors also are the test
errors of a model that sees each day's count once it has forecast it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SEASON = 7
#: Coefficients of the MA side stay within this, so that old errors fade.
MA_LIMIT = 0.98
#: Room behind the series in which old errors fade to nothing.
FADING = 8192
#: This share of the days before the test chooses the orders.
CHOOSING = 0.2
STEPS = 12


@dataclass(frozen=True)
class Orders:
    """AR terms, differences and MA terms; then the same at the season's distance."""

    p: int
    d: int
    q: int
    sp: int = 0
    sd: int = 0
    sq: int = 0


PLAIN = [Orders(0, 1, 0), Orders(1, 0, 0), Orders(1, 0, 1), Orders(2, 0, 1), Orders(0, 1, 1), Orders(1, 1, 1), Orders(7, 0, 0)]
SEASONAL = [Orders(0, 0, 0, 0, 1, 0), Orders(1, 0, 1, 1, 0, 0), Orders(1, 0, 1, 1, 0, 1), Orders(0, 1, 1, 1, 0, 1), Orders(1, 0, 1, 0, 1, 1), Orders(1, 1, 1, 0, 1, 1)]


def _factor(coefficients: np.ndarray, lag: int) -> np.ndarray:
    """1 - c1 B^lag - c2 B^(2 lag) - ..., by ascending power of B."""
    out = np.zeros(len(coefficients) * lag + 1)
    out[0], out[lag::lag] = 1, -coefficients
    return out


def one_step_errors(series: np.ndarray, orders: Orders, coefficients: np.ndarray) -> np.ndarray:
    """Each value minus its forecast from the values before it, or 0 where there
    are too few of them."""
    ar, sar, ma, sma = np.split(coefficients, np.cumsum([orders.p, orders.sp, orders.q]))
    left = np.convolve(_factor(ar, 1), _factor(sar, SEASON))
    for lag in [1] * orders.d + [SEASON] * orders.sd:
        left = np.convolve(left, _factor(np.ones(1), lag))
    right = np.convolve(_factor(ma, 1), _factor(sma, SEASON))
    room = 1 << (len(series) + FADING - 1).bit_length()
    changes = np.convolve(series, left)[: len(series)]
    changes[: len(left) - 1] = 0
    return np.fft.irfft(np.fft.rfft(changes, room) / np.fft.rfft(right, room), room)[: len(series)]


def fit(series: np.ndarray, orders: Orders) -> np.ndarray:
    """Coefficients with the least sum of squared one-step errors found."""
    count = orders.p + orders.sp + orders.q + orders.sq
    bound = np.repeat([np.inf, MA_LIMIT, MA_LIMIT ** SEASON], [orders.p + orders.sp, orders.q, orders.sq])
    errors = lambda c: one_step_errors(series, orders, c)
    # AR and MA terms begin apart: equal ones cancel, and no step would part them.
    best = np.repeat([0.2, 0], [orders.p + orders.sp, orders.q + orders.sq])
    now = errors(best)
    for _ in range(STEPS if count else 0):
        slopes = np.stack([(errors(best + 1e-5 * unit) - now) / 1e-5 for unit in np.eye(count)], axis=1)
        step = np.linalg.lstsq(slopes, -now, rcond=1e-8)[0]
        for part in (1, 0.5, 0.1, 0.01):
            tried = np.clip(best + part * step, -bound, bound)
            then = errors(tried)
            if then @ then < now @ now:
                break
        else:
            return best
        gain = 1 - (then @ then) / (now @ now)
        best, now = tried, then
        if gain < 1e-6:
            break
    return best


def test_errors(series: np.ndarray, first_test: int, candidates: list[Orders]) -> np.ndarray:
    """Absolute one-step errors from ``first_test`` on. The orders are those that
    forecast the last days before it best; then all days before it fit the model."""
    level = series[:first_test].mean()
    centred = series - level
    held_back = first_test - int(first_test * CHOOSING)

    def loss(orders: Orders) -> float:
        return np.abs(one_step_errors(centred[:first_test], orders, fit(centred[:held_back], orders))[held_back:]).mean()

    usable = [o for o in candidates if held_back > 3 * (o.p + o.d + SEASON * (o.sp + o.sd + o.sq)) + 10] if held_back < first_test else []
    if not usable:
        # Too short to fit anything: the value of the day before.
        return np.abs(np.diff(series))[first_test - 1:]
    orders = min(usable, key=loss)
    return np.abs(one_step_errors(centred, orders, fit(centred[:first_test], orders))[first_test:])


def area_scores(series: DataFrame) -> DataFrame:
    """``area, model, n_test, test_mae, base_mae`` for an ARIMA and a seasonal ARIMA
    model of each area. ``series`` has ``area, day, n`` and ``is_test``, true for
    the test days, which are the last ones. Areas without test days have no rows."""

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values, first_test = rows["n"].to_numpy(np.float64), int((~rows["is_test"]).sum())
        base = np.abs(np.diff(values))[first_test - 1:]
        return pd.DataFrame([
            (rows["area"].iloc[0], model, len(base), test_errors(values, first_test, candidates).mean(), base.mean())
            for model, candidates in (("arima", PLAIN), ("sarima", SEASONAL)) if len(base)
        ], columns=["area", "model", "n_test", "test_mae", "base_mae"])

    return series.groupBy("area").applyInPandas(score, "area string, model string, n_test long, test_mae double, base_mae double")
