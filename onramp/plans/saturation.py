"""Saturation curves of acquisition cost: y = a + b x^h / (k^h + x^h) per market.

For given k (half-way spend) and h (steepness) the best a and b follow from a straight
line, so only k and h are searched: first on a grid fine enough to see every valley of the
squared error, then by damped Gauss-Newton steps from the floor of each valley.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.plans.cohorts import acquisition_cost_frame
from onramp.sources.tables import Tables

STEEPNESS = (0.1, 10.0)
LEAST_ROWS = 5
# Grid steps in log k and log h: the steepest curve rises over about 0.2 in log x.
GRID_STEP_K = 0.05
GRID_STEPS_H = 40
NEWTON_STEPS = 200
FIT_SCHEMA = ("market_id int, n long, a double, b double, k double, h double, sse double, r2 double, "
              "converged boolean")


def _line(f: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least-squares a and b of y = a + b f along the last axis, and the squared error."""
    df = f - f.mean(axis=-1, keepdims=True)
    dy = y - y.mean()
    var = (df * df).sum(axis=-1)
    b = np.where(var > 1e-24, (df * dy).sum(axis=-1) / np.maximum(var, 1e-24), 0.0)
    error = dy - b[..., None] * df
    return y.mean() - b * f.mean(axis=-1), b, (error * error).sum(axis=-1)


def _rise(log_x: np.ndarray, log_k: np.ndarray, log_h: np.ndarray) -> np.ndarray:
    """x^h / (k^h + x^h), which is 0 at x = 0 (log x minus infinity)."""
    return 1.0 / (1.0 + np.exp(np.clip(-np.exp(log_h) * (log_x - log_k), -700.0, 700.0)))


def _descend(log_x: np.ndarray, y: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray
             ) -> tuple[float, np.ndarray]:
    """Gauss-Newton steps in (log k, log h) within their limits; a and b follow along."""
    def error(p: np.ndarray) -> float:
        return float(_line(_rise(log_x, p[0], p[1]), y)[2])

    best, damping = error(at), 1e-3
    for _ in range(NEWTON_STEPS):
        f = _rise(log_x, at[0], at[1])
        a, b, _ = _line(f, y)
        slope = b * f * (1.0 - f)
        steepness = np.exp(at[1])
        distance = np.where(np.isfinite(log_x), steepness * (log_x - at[0]), 0.0)
        moves = np.stack([-steepness * slope, distance * slope], axis=1)
        basis = np.linalg.qr(np.stack([np.ones_like(f), f], axis=1))[0]
        moves -= basis @ (basis.T @ moves)
        pull = moves.T @ (y - a - b * f)
        # A parameter that its limit holds back stays there while the other one moves.
        free = ~(((at <= low) & (pull < 0)) | ((at >= high) & (pull > 0)))
        curve = moves.T @ moves
        moved = False
        while free.any() and damping < 1e12:
            damped = curve + damping * np.diag(np.diag(curve) + 1e-30)
            step = np.zeros(2)
            step[free] = np.linalg.lstsq(damped[np.ix_(free, free)], pull[free], rcond=None)[0]
            target = np.clip(at + np.clip(step, -1.0, 1.0), low, high)
            reached = error(target)
            if reached < best:
                moved = best - reached > 1e-13 * best
                at, best, damping = target, reached, damping / 5.0
                break
            damping *= 4.0
        if not moved:
            break
    return best, at


def fit_saturation(x: np.ndarray, y: np.ndarray) -> dict[str, object]:
    """Parameters of the saturation curve with the least squared error.

    Everything but ``converged`` (false) is missing with under five points, under two
    different positive x or a single y.  ``converged`` is also false if k or h ends at a limit.
    """
    positive = np.unique(x[x > 0])
    if len(x) < LEAST_ROWS or len(positive) < 2 or np.ptp(y) == 0:
        return {"converged": False}
    with np.errstate(divide="ignore"):
        log_x = np.log(x)
    low = np.array([np.log(positive[0]), np.log(STEEPNESS[0])])
    high = np.array([np.log(positive[-1]), np.log(STEEPNESS[1])])
    ks = np.linspace(low[0], high[0], int(np.ceil((high[0] - low[0]) / GRID_STEP_K)) + 2)
    hs = np.linspace(low[1], high[1], GRID_STEPS_H)
    errors = np.stack([_line(_rise(log_x, ks[:, None], h), y)[2] for h in hs], axis=1)
    walled = np.pad(errors, 1, constant_values=np.inf)
    around = np.min([walled[i:i + len(ks), j:j + len(hs)] for i in range(3) for j in range(3)], axis=0)
    floors = [np.array([ks[i], hs[j]]) for i, j in np.argwhere(errors <= around)]
    sse, at = min((_descend(log_x, y, floor, low, high) for floor in floors), key=lambda found: found[0])
    a, b, _ = _line(_rise(log_x, at[0], at[1]), y)
    held = np.isclose(at, low, atol=1e-6) | np.isclose(at, high, atol=1e-6)
    return {"a": float(a), "b": float(b), "k": float(np.exp(at[0])), "h": float(np.exp(at[1])), "sse": sse,
            "r2": 1.0 - sse / float(((y - y.mean()) ** 2).sum()), "converged": not held.any()}


def saturation_fit_frame(data: DataFrame) -> DataFrame:
    """One fit per ``market_id`` from points ``x``, ``y``, of which a market has one per week."""
    def fit(points: pd.DataFrame) -> pd.DataFrame:
        found = fit_saturation(points["x"].to_numpy(float), points["y"].to_numpy(float))
        columns = [field.split()[0] for field in FIT_SCHEMA.split(", ")]
        return pd.DataFrame([{"market_id": points["market_id"].iloc[0], "n": len(points), **found}],
                            columns=columns)

    return data.groupBy("market_id").applyInPandas(fit, FIT_SCHEMA)


def saturation_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit each market's weekly acquisition cost to a saturation curve of its paid spend, to see
    where more spend stops raising the cost."""
    t = Tables(spark, root)
    data = acquisition_cost_frame(t.spend, t.applicants).select(
        "market_id", F.col("paid_spend").cast("double").alias("x"), F.col("cpa").alias("y"))
    return saturation_fit_frame(data.where("x >= 0 and y is not null"))
