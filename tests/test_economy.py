"""The local-economy regression against least squares with explicit dummies."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from onramp.plans import economy
from onramp.sources.sinks import read_current

CHANGES = [f"yoy_{c}" for c in economy.YOY]


def reference(rows):
    """Coefficients and HC3 errors of the regressors by a full dummy design."""
    values = np.array([[r[c] for c in CHANGES] for r in rows])
    spread = values.std(axis=0, ddof=1)
    z = (values - values.mean(axis=0)) / np.where(spread > 0, spread, 1)
    kinds = [[r["market_id"] for r in rows], [r["month"].month for r in rows], [r["month"].year for r in rows]]
    x = np.column_stack([z[:, 1:], *[[float(v == k) for v in kind] for kind in kinds for k in sorted(set(kind))]])
    inverse = np.linalg.pinv(x.T @ x)
    leverage = np.einsum("ij,jk,ik->i", x, inverse, x)
    keep = leverage < 1 - 1e-9
    x, y = x[keep], z[keep, 0]
    inverse = np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    weight = ((y - x @ beta) / (1 - leverage[keep])) ** 2
    errors = np.sqrt(np.maximum(np.diag(inverse @ (x * weight[:, None]).T @ x @ inverse), 0))
    return beta[:4], errors[:4], int(keep.sum())


def test_coefficients_match_explicit_dummies(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    names = {r["market_id"]: r["name"] for r in spark.read.parquet(f"{root}/markets.parquet").collect()}
    rows = [r for r in economy.economy_panel(spark, root).collect()
            if None not in [r[c] for c in CHANGES] and not names[r["market_id"]].endswith(", CA")
            and abs(r["yoy_applicants"]) <= 4 and abs(r["yoy_unemployment"]) <= 2]
    beta, errors, n = reference(rows)
    got = {r["term"]: r for r in economy.economy_regression(spark, root, out=scratch).collect()}
    assert list(sorted(got)) == sorted(economy.REGRESSORS)
    for i, term in enumerate(economy.REGRESSORS):
        assert got[term]["n"] == n
        assert (got[term]["coef"], got[term]["se"]) == pytest.approx((beta[i], errors[i]), rel=1e-5)
        assert got[term]["mean"] == pytest.approx(np.mean([r[term] for r in rows]))
    assert read_current(spark, f"{scratch}/panel").count() == n
    inflation = read_current(spark, f"{scratch}/variance_inflation").collect()
    assert len(inflation) == 4 and all(r["vif"] >= 1 for r in inflation)


def test_constant_terms_and_lone_rows_have_no_say(spark):
    rng = np.random.default_rng(4)
    rows = [(m, dt.date(2024 + k // 12, k % 12 + 1, 1), *map(float, rng.normal(0, 0.2, 3)), 0.5, float(rng.normal()))
            for m in range(1, 6) for k in range(15)] + [(9, dt.date(2024, 3, 1), 0.1, 0.2, 0.3, 0.5, 0.1)]
    order = ["yoy_applicants", "yoy_unemployment", "yoy_cpi", "yoy_minimum_wage", "yoy_density"]
    panel = spark.createDataFrame(rows, ["market_id", "month", *order])
    markets = spark.createDataFrame([(m, f"Town {m}, TX") for m in range(1, 10)], "market_id long, name string")
    z = economy.standardized_changes(panel, markets)
    got = {r["term"]: r for r in economy.economy_coefficients(economy.fit_without_leverage_one(z), z).collect()}
    beta, errors, n = reference([dict(zip(["market_id", "month", *order], r)) for r in rows])
    assert n == 75 and {r["n"] for r in got.values()} == {75}
    assert got["yoy_minimum_wage"]["coef"] is None and got["yoy_minimum_wage"]["mean"] == 0.5
    for i in (0, 1, 3):
        term = economy.REGRESSORS[i]
        assert (got[term]["coef"], got[term]["se"]) == pytest.approx((beta[i], errors[i]), rel=1e-6)
