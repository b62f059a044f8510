"""Fixed-effects regressions against NumPy least squares with explicit dummies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from onramp.plans import regression


@pytest.fixture(scope="module")
def design(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    z = regression.standardized_panel(spark, root)
    rows = [r for r in z.orderBy("market_id", "month").collect()
            if None not in (r.z_applicants, r.z_spend, r.z_active_workers)]
    counts = {}
    for r in rows:
        counts[r.market_id] = counts.get(r.market_id, 0) + 1
    rows = [r for r in rows if counts[r.market_id] > 1]
    markets = sorted({r.market_id for r in rows})
    months = sorted({r.month.month for r in rows})
    years = sorted({r.month.year for r in rows})
    cols = []
    for r in rows:
        x = [r.z_spend, r.z_active_workers]
        x += [float(r.market_id == m) for m in markets]          # every market: no intercept
        x += [float(r.month.month == m) for m in months[1:]]     # first month dropped
        x += [float(r.month.year == y) for y in years[1:]]       # first year dropped
        cols.append(x)
    x = np.array(cols)
    y = np.array([r.z_applicants for r in rows])
    groups = np.array([r.market_id for r in rows])
    return root, x, y, groups, len(markets)


def _ols(x, y):
    xtx_inv = np.linalg.pinv(x.T @ x)
    beta = xtx_inv @ x.T @ y
    return beta, xtx_inv, y - x @ beta


def test_hc3_matches_explicit_dummies(spark, design):
    root, x, y, _, _ = design
    beta, xtx_inv, e = _ols(x, y)
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    meat = (x * (e ** 2 / (1.0 - h) ** 2)[:, None]).T @ x
    se = np.sqrt(np.diag(xtx_inv @ meat @ xtx_inv))
    got = {r.term: r for r in regression.fe_regression_hc3(spark, root).collect()}
    for i, term in enumerate(regression.TERMS):
        assert got[term].coef == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term].se == pytest.approx(se[i], rel=1e-6)
        assert got[term].n == len(y)


def test_clustered_matches_explicit_dummies(spark, design):
    root, x, y, groups, g = design
    beta, xtx_inv, e = _ols(x, y)
    k = np.linalg.matrix_rank(x)
    meat = np.zeros((x.shape[1], x.shape[1]))
    for m in np.unique(groups):
        s = x[groups == m].T @ e[groups == m]
        meat += np.outer(s, s)
    n = len(y)
    scale = g / (g - 1.0) * (n - 1.0) / (n - k)
    se = np.sqrt(np.diag(scale * xtx_inv @ meat @ xtx_inv))
    got = {r.term: r for r in regression.fe_regression_clustered(spark, root).collect()}
    for i, term in enumerate(regression.TERMS):
        assert got[term].coef == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term].se == pytest.approx(se[i], rel=1e-6)


def test_collinearity_without_constant(spark, design):
    root, x, _, _, _ = design
    xs = x[:, :2]
    vif = []
    for j in range(2):
        other = xs[:, [1 - j]]
        coef = np.linalg.lstsq(other, xs[:, j], rcond=None)[0]
        resid = xs[:, j] - other @ coef
        r2 = 1.0 - (resid @ resid) / (xs[:, j] @ xs[:, j])
        vif.append(1.0 / (1.0 - r2))
    eig = np.linalg.eigvalsh(xs.T @ xs)
    got = {r.term: r for r in regression.collinearity_diagnostics(spark, root).collect()}
    for j, term in enumerate(regression.TERMS):
        assert got[term].vif == pytest.approx(vif[j], rel=1e-6)
        assert got[term].condition == pytest.approx(np.sqrt(eig.max() / eig.min()), rel=1e-6)


def test_standardized_panel_uses_sample_std(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    panel = regression.market_month_panel(spark, root)
    z = regression.standardized_panel(spark, root)
    vals = [r.applicants for r in panel.collect() if r.applicants > 0]
    logs = np.log(np.array(vals, dtype=float))
    zs = np.array([r.z_applicants for r in z.where(F.col("z_applicants").isNotNull()).collect()])
    assert sorted(zs) == pytest.approx(sorted((logs - logs.mean()) / logs.std(ddof=1)))


def test_terms_are_a_choice(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = regression.fe_regression_clustered(
        spark, root, time_effects=("month",), terms=["z_spend", "z_deliveries"]).collect()
    assert [r.term for r in got] == ["z_spend", "z_deliveries"]
    assert all(r.n > 0 for r in got)


def test_partial_regression_slopes_equal_the_coefficients(spark, design):
    root, x, y, _, _ = design
    beta, _, e = _ols(x, y)
    coefs = {r.term: r.coef for r in regression.fe_regression_hc3(spark, root).collect()}
    rows = regression.partial_regression(spark, root).collect()
    for j, term in enumerate(regression.TERMS):
        pts = [(r.x_partial, r.y_partial) for r in rows if r.term == term]
        xp = np.array([p[0] for p in pts])
        yp = np.array([p[1] for p in pts])
        assert len(pts) == len(y)
        assert (xp @ yp) / (xp @ xp) == pytest.approx(coefs[term], rel=1e-6)
        assert coefs[term] == pytest.approx(beta[j], rel=1e-6, abs=1e-9)
    resid = np.array(sorted(r.resid for r in rows if r.term == regression.TERMS[0]))
    assert resid == pytest.approx(np.sort(e), abs=1e-9)


def test_effect_sizes_translate_slopes(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fit = {r.term: r for r in regression.fe_regression_hc3(spark, root).collect()}
    got = {r.term: r for r in regression.effect_sizes(spark, root).collect()}
    panel = regression.market_month_panel(spark, root).collect()

    def logs(col):
        return np.log(np.array([getattr(r, col) for r in panel if getattr(r, col) > 0], float))

    ly = logs("applicants")
    for term in regression.TERMS:
        lx = logs(term[2:])
        coef, se = fit[term].coef, fit[term].se
        r = got[term]
        assert r.natural == pytest.approx(coef * ly.std(ddof=1) / lx.std(ddof=1), rel=1e-6)
        assert (r.x_p5, r.x_p95) == (pytest.approx(np.percentile(lx, 5)),
                                     pytest.approx(np.percentile(lx, 95)))
        scale = ly.std(ddof=1) / lx.std(ddof=1)
        want = ly.mean() + (coef - 1.96 * se) * (np.percentile(lx, 5) - lx.mean()) * scale
        assert r.y_low_p5 == pytest.approx(want, rel=1e-6)


def test_coefficient_table_describes_the_panel_rows_used(spark, design):
    root = design[0]
    panel = regression.market_month_panel(spark, root).toPandas()
    used = panel[(panel.applicants > 0) & (panel.spend > 0) & (panel.active_workers > 0)]
    used = used[used.groupby("market_id").market_id.transform("size") > 1]
    assert len(used) == len(design[2])
    table = {(r.model, r.term): r for r in regression.coefficient_table(spark, root).collect()}
    assert len(table) == 2 * len(regression.TERMS)
    hc3 = {r.term: r for r in regression.fe_regression_hc3(spark, root).collect()}
    for term in regression.TERMS:
        for model in ("hc3", "cluster"):
            row = table[model, term]
            assert row.coef == pytest.approx(hc3[term].coef)
            assert row["mean"] == pytest.approx(used[term[2:]].mean())
            assert row["std"] == pytest.approx(used[term[2:]].std())
        assert table["hc3", term].se == pytest.approx(hc3[term].se)


def test_triangular_factor_keeps_the_condition_number_that_moments_lose(spark):
    from onramp.operators.matrices import gram, triangular_factor
    rng = np.random.default_rng(8)
    left, right = np.linalg.qr(rng.normal(size=(400, 3)))[0], np.linalg.qr(rng.normal(size=(3, 3)))[0]
    x = left @ np.diag([1.0, 1e-5, 1e-10]) @ right
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(7)
    values = np.linalg.svd(triangular_factor(df, "abc", merge_tasks=3), compute_uv=False)
    assert values[0] / values[-1] == pytest.approx(1e10, rel=1e-4)
    n, moments = gram(df, "abc")
    assert n == 400 and np.allclose(moments, x.T @ x)
    assert not triangular_factor(df.limit(0), "abc").any()
