"""Regional regression: market x month panel, standardisation, fixed-effects OLS
with HC3 or market-clustered errors, diagnostics and effect sizes.

Scale design: all row-level work is Spark aggregation.  Market effects are
absorbed by demeaning within market (Frisch-Waugh-Lovell), month-of-year and
year effects stay as dummy columns, and the regression needs only the k x k
Gram matrix ``X'X`` and ``X'y`` (k = regressors + dummies, about 15), which each
task sums over its rows.  The HC3 leverage of the full dummy model is
``1/n_market + x'(X'X)^-1 x`` on demeaned x, so the sandwich is a second sum of
the same size; clustered errors sum scores per market first.  The panel itself is a few rows per market and month; it is
checkpointed once to the session's checkpoint folder so the several passes do
not rebuild it from the fact tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import month_start, safe_div
from onramp.operators.matrices import gram, sum_over_rows, triangular_factor
from onramp.operators.relational import pct_change
from onramp.operators.scalars import with_scalars
from onramp.plans.calendar import date_spine
from onramp.sources.sinks import materialize
from onramp.sources.tables import Tables

Z95 = 1.959964
PANEL_COLUMNS = ["applicants", "deliveries", "active_workers", "spend", "population",
                 "yoy_applicants", "yoy_spend"]
STANDARDIZED = ["applicants", "spend", "active_workers"]
TERMS = ["z_spend", "z_active_workers"]
RESPONSE = "z_applicants"


# ---------------------------------------------------------------------------
# panel


def market_month_panel_frame(t: Tables, exclude=(), applicants_cut: float | None = None
                             ) -> DataFrame:
    # Market x month applicant counts, written once: the month range and the
    # panel both read them.
    apps = materialize(t.applicants.groupBy("market_id", month_start("applied_date").alias("month"))
                       .agg(F.count(F.lit(1)).alias("applicants")), "panel_applicants")
    valid = t.deliveries.where(F.col("is_valid"))
    dl = (valid.groupBy("market_id", month_start("active_date").alias("month"))
          .agg(F.count(F.lit(1)).alias("deliveries"),
               F.countDistinct("worker_id").alias("active_workers")))
    sp = (t.spend.groupBy("market_id", month_start("spend_date").alias("month"))
          .agg(F.sum("amount").cast("double").alias("spend")))
    span = apps.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = (date_spine(with_scalars(t.markets.select("market_id",
                                                     F.col("age18plus").alias("population")),
                                    span), "lo", "hi", "month")
            .select("market_id", "population", F.col("period").alias("month")))
    p = (grid.join(apps, ["market_id", "month"], "left").join(dl, ["market_id", "month"], "left")
         .join(sp, ["market_id", "month"], "left")
         .withColumns({"applicants": F.coalesce("applicants", F.lit(0)).cast("long"),
                       "deliveries": F.coalesce("deliveries", F.lit(0)).cast("long"),
                       "active_workers": F.coalesce("active_workers", F.lit(0)).cast("long"),
                       "spend": F.coalesce("spend", F.lit(0.0))}))
    p = p.withColumns({f"yoy_{c}": pct_change(c, 12, ["market_id"], "month")
                       for c in ("applicants", "spend")})
    if exclude:
        p = p.where(~F.col("market_id").isin(list(exclude)))
    if applicants_cut is not None:
        p = p.where(F.col("applicants") <= applicants_cut)
    return p.select("market_id", "month", "applicants", "deliveries", "active_workers", "spend",
                    "population", "yoy_applicants", "yoy_spend")


def market_month_panel(spark: SparkSession, root: str, *, exclude=(),
                       applicants_cut: float | None = None) -> DataFrame:
    """Market x month panel of applicants, deliveries, active workers and spend
    with year-on-year changes; excluded markets and outlier rows dropped."""
    return market_month_panel_frame(Tables(spark, root), exclude, applicants_cut)


def standardize_frame(panel: DataFrame, cols=STANDARDIZED, log: bool = True) -> DataFrame:
    """Adds ``x_<c>`` (the value, or its log with non-positive values NULL) and
    ``z_<c>`` (z-score with the sample standard deviation over non-NULL rows)."""
    df = panel
    for c in cols:
        v = F.col(c).cast("double")
        df = df.withColumn(f"x_{c}", F.when(v > 0, F.ln(F.when(v > 0, v))) if log else v)
    stats = df.agg(*[F.avg(f"x_{c}").alias(f"m_{c}") for c in cols],
                   *[F.stddev_samp(f"x_{c}").alias(f"s_{c}") for c in cols])
    df = with_scalars(df, stats)
    return df.withColumns({
        f"z_{c}": F.when(F.col(f"s_{c}") != 0,
                         safe_div(F.col(f"x_{c}") - F.col(f"m_{c}"), F.col(f"s_{c}")))
        for c in cols})


def standardized_panel(spark: SparkSession, root: str, *, log: bool = True) -> DataFrame:
    """z-scores of applicants, spend and active workers (after a natural log by default)."""
    z = standardize_frame(market_month_panel_frame(Tables(spark, root)), log=log)
    return z.select("market_id", "month", *[f"z_{c}" for c in STANDARDIZED])


# ---------------------------------------------------------------------------
# fixed-effects OLS


def _dot(coefs, cols: list[str]) -> Column:
    expr = F.lit(0.0)
    for b, c in zip(coefs, cols):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def normal_p(z: float | None) -> float | None:
    """Two-sided p-value of a standard normal statistic."""
    if z is None or not math.isfinite(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


@dataclass
class FixedEffectsFit:
    """A fitted ``y ~ terms + market + month-of-year + year`` model."""

    data: DataFrame           # rows used, with demeaned columns d_<col>
    terms: list[str]
    dummies: list[str]
    beta: np.ndarray          # coefficients of terms + dummies
    xtx_inv: np.ndarray
    n: int

    @property
    def columns(self) -> list[str]:
        return self.terms + self.dummies

    @property
    def dcols(self) -> list[str]:
        return [f"d_{c}" for c in self.columns]

    def residual(self) -> Column:
        return F.col(f"d_{RESPONSE}") - _dot(self.beta, self.dcols)

    def leverage(self) -> Column:
        """Needs the demeaned columns as one array ``_d``."""
        def dot(a: Column, b: Column) -> Column:
            return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)

        inverse = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in self.xtx_inv])
        return F.lit(1.0) / F.col("_rows") + dot(F.transform(inverse, lambda row: dot(row, F.col("_d"))),
                                                 F.col("_d"))

    def hc3_cov(self) -> np.ndarray:
        inverse, beta = self.xtx_inv, self.beta

        def meat(rows: np.ndarray) -> np.ndarray:
            size, y, x = rows[:, 0], rows[:, 1], rows[:, 2:]
            # The market's own effect takes one share of each of its rows.
            leverage = 1.0 / size + np.einsum("ij,jk,ik->i", x, inverse, x)
            weight = ((y - x @ beta) / (1.0 - leverage)) ** 2
            return (x * weight[:, None]).T @ x

        columns = ["_rows", f"d_{RESPONSE}", *self.dcols]
        return inverse @ sum_over_rows(self.data, columns, meat) @ inverse

    def cluster_cov(self) -> np.ndarray:
        score = F.transform(F.array(*self.dcols), lambda x: x * self.residual())
        sums = (self.data.select("market_id", F.posexplode(score).alias("i", "score"))
                .groupBy("market_id", "i").agg(F.sum("score").alias("score")).collect())
        markets = {m: place for place, m in enumerate({r["market_id"] for r in sums})}
        scores = np.zeros((len(markets), len(self.dcols)))
        for r in sums:
            scores[markets[r["market_id"]], r["i"]] = r["score"]
        g, n = len(markets), self.n
        # Time effects that the markets' effects already explain are no parameters.
        parameters = int(np.linalg.matrix_rank(self.xtx_inv, hermitian=True)) + g
        scale = (g / (g - 1.0)) * ((n - 1.0) / (n - parameters)) if g > 1 and n > parameters else 1.0
        return scale * (self.xtx_inv @ scores.T @ scores @ self.xtx_inv)

    def table(self, cov: np.ndarray, spark: SparkSession) -> DataFrame:
        rows = []
        for i, term in enumerate(self.terms):
            coef = float(self.beta[i])
            var = float(cov[i, i])
            se = math.sqrt(var) if var >= 0 else None
            z = coef / se if se else None
            rows.append((term, coef, se, z, normal_p(z),
                         coef - Z95 * se if se is not None else None,
                         coef + Z95 * se if se is not None else None, self.n))
        return spark.createDataFrame(
            rows, "term string, coef double, se double, z double, p double, ci_low double, "
                  "ci_high double, n bigint")


def regression_rows(z: DataFrame, time_effects=("month", "year"), terms=TERMS
                    ) -> tuple[DataFrame, list[str]]:
    """Rows with all z values, markets with more than one row, plus dummy columns."""
    cols = [RESPONSE] + list(terms)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    rows = z.where(complete)
    rows = rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("market_id")))
    rows = rows.where(F.col("_rows") > 1)
    dummies = []
    cats = rows.select(F.month("month").alias("moy"), F.year("month").alias("yr")).distinct().collect()
    if "month" in time_effects:
        moys = sorted({r["moy"] for r in cats})
        for m in moys[1:]:
            rows = rows.withColumn(f"moy_{m}", (F.month("month") == m).cast("double"))
            dummies.append(f"moy_{m}")
    if "year" in time_effects:
        yrs = sorted({r["yr"] for r in cats})
        for y in yrs[1:]:
            rows = rows.withColumn(f"yr_{y}", (F.year("month") == y).cast("double"))
            dummies.append(f"yr_{y}")
    return rows, dummies


def fit_fixed_effects(z: DataFrame, time_effects=("month", "year"), terms=TERMS
                      ) -> FixedEffectsFit:
    terms = list(terms)
    rows, dummies = regression_rows(z, time_effects, terms)
    cols = [RESPONSE] + terms + dummies
    per_market = Window.partitionBy("market_id")
    # ``z`` is already a written table of market x month rows, so the passes
    # below re-read a few thousand rows, not the facts behind them.
    demeaned = rows.withColumns({f"d_{c}": F.col(c) - F.avg(c).over(per_market) for c in cols})
    dcols = [f"d_{c}" for c in terms + dummies]
    n, m = gram(demeaned, [f"d_{RESPONSE}"] + dcols)
    xtx = m[1:, 1:]
    xty = m[1:, 0]
    # Dummies fully absorbed by the market effects have zero columns; a
    # pseudo-inverse gives them zero weight, as dropping them would.
    xtx_inv = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True)
    beta = xtx_inv @ xty
    return FixedEffectsFit(demeaned, terms, dummies, beta, xtx_inv, n)


def _panel_fit(spark: SparkSession, root: str, time_effects=("month", "year"), log: bool = True,
               terms=TERMS) -> tuple[DataFrame, FixedEffectsFit]:
    """Standardize the panel (the response and every term's column), write it
    once, and fit.  Terms are ``z_<panel column>``."""
    cols = list(dict.fromkeys(list(STANDARDIZED) + [t[2:] for t in terms]))
    z = standardize_frame(market_month_panel_frame(Tables(spark, root)), cols, log=log)
    z = materialize(z)
    return z, fit_fixed_effects(z, time_effects, terms)


def fe_regression_hc3(spark: SparkSession, root: str, *, log: bool = True, terms=TERMS
                      ) -> DataFrame:
    """OLS of standardized applicants on standardized spend and active workers
    (or other ``z_<panel column>`` terms) with market, month-of-year and year
    effects; HC3 robust errors."""
    _, fit = _panel_fit(spark, root, log=log, terms=terms)
    return fit.table(fit.hc3_cov(), spark)


def fe_regression_clustered(spark: SparkSession, root: str, *, time_effects=("month", "year"),
                            log: bool = True, terms=TERMS) -> DataFrame:
    """The fixed-effects regression with market-clustered standard errors; the
    time effects and the terms are choices."""
    _, fit = _panel_fit(spark, root, time_effects, log, terms)
    return fit.table(fit.cluster_cov(), spark)


def _term_stats(fit: FixedEffectsFit) -> DataFrame:
    """Mean and sample std of each term's panel value, neither logged nor standardized, over rows used."""
    rows = [F.struct(F.lit(t).alias("term"), F.col(t[2:]).cast("double").alias("v")) for t in fit.terms]
    long = fit.data.select(F.inline(F.array(*rows)))
    return long.groupBy("term").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"))


def coefficient_table_frame(spark: SparkSession, fit: FixedEffectsFit) -> DataFrame:
    hc3 = fit.table(fit.hc3_cov(), spark).withColumn("model", F.lit("hc3"))
    cl = fit.table(fit.cluster_cov(), spark).withColumn("model", F.lit("cluster"))
    both = hc3.unionByName(cl).join(_term_stats(fit), "term", "left")
    return both.select("model", "term", "coef", "se", "p", "mean", "std")


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """HC3 and clustered fits side by side with each term's mean and std."""
    _, fit = _panel_fit(spark, root)
    return coefficient_table_frame(spark, fit)


def collinearity_frame(spark: SparkSession, fit: FixedEffectsFit) -> DataFrame:
    factor = triangular_factor(fit.data, fit.terms)
    values = np.linalg.svd(factor, compute_uv=False)
    rows = [(term, None, None) for term in fit.terms]
    if values[-1] > values[0] * np.finfo(float).eps:
        # (X'X)^-1 = R^-1 R^-T, whose diagonal is what the other columns leave unexplained.
        left = 1.0 / (np.linalg.inv(factor) ** 2).sum(axis=1)
        vifs = (factor ** 2).sum(axis=0) / left
        rows = [(term, float(vif), float(values[0] / values[-1])) for term, vif in zip(fit.terms, vifs)]
    return spark.createDataFrame(rows, "term string, vif double, condition double")


def collinearity_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation of each regressor (uncentred, no constant) and the
    condition number of the regressor matrix."""
    _, fit = _panel_fit(spark, root)
    return collinearity_frame(spark, fit)


def partial_regression_frame(fit: FixedEffectsFit) -> DataFrame:
    """Fitted values, residuals and added-variable pairs per regressor."""
    cols = [f"d_{RESPONSE}"] + fit.dcols
    _, m = gram(fit.data, cols)
    idx = {c: i for i, c in enumerate(cols)}
    parts = []
    resid = fit.residual()
    for term in fit.terms:
        others = [c for c in fit.dcols if c != f"d_{term}"]
        o = [idx[c] for c in others]
        inv = np.linalg.pinv(m[np.ix_(o, o)])
        bx = inv @ m[o, idx[f"d_{term}"]]
        by = inv @ m[o, idx[f"d_{RESPONSE}"]]
        parts.append(F.struct(
            F.lit(term).alias("term"),
            (F.col(f"d_{term}") - _dot(bx, others)).alias("x_partial"),
            (F.col(f"d_{RESPONSE}") - _dot(by, others)).alias("y_partial")))
    df = fit.data.select("market_id", "month", (F.col(RESPONSE) - resid).alias("fitted"),
                         resid.alias("resid"), F.inline(F.array(*parts)))
    return df.select("market_id", "month", "term", "fitted", "resid", "x_partial", "y_partial")


def partial_regression(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values, residuals and partial-regression pairs of the fixed-effects model."""
    _, fit = _panel_fit(spark, root)
    return partial_regression_frame(fit)


def effect_sizes_frame(spark: SparkSession, z: DataFrame, fit: FixedEffectsFit) -> DataFrame:
    hc3 = {r["term"]: r for r in fit.table(fit.hc3_cov(), spark).collect()}
    raw = [t[2:] for t in fit.terms]
    standardized = list(dict.fromkeys([RESPONSE[2:]] + raw))
    stats = z.agg(*[F.first(f"m_{c}").alias(f"m_{c}") for c in standardized],
                  *[F.first(f"s_{c}").alias(f"s_{c}") for c in standardized],
                  *[F.percentile(f"x_{c}", F.array(F.lit(0.05), F.lit(0.95))).alias(f"p_{c}")
                    for c in raw]).first()
    my, sy = stats["m_applicants"], stats["s_applicants"]
    rows = []
    for term in fit.terms:
        c = term[2:]
        coef, se = hc3[term]["coef"], hc3[term]["se"]
        mx, sx = stats[f"m_{c}"], stats[f"s_{c}"]
        p5, p95 = (stats[f"p_{c}"] or [None, None])
        natural = float(coef * sy / sx) if sx and sy is not None else None

        def band(x, sign):
            if None in (x, mx, sx, sy, my, se) or not sx:
                return None
            return float(my + (coef + sign * 1.96 * se) * (x - mx) / sx * sy)

        rows.append((term, natural, p5, p95, band(p5, -1), band(p5, 1), band(p95, -1),
                     band(p95, 1)))
    return spark.createDataFrame(
        rows, "term string, natural double, x_p5 double, x_p95 double, y_low_p5 double, "
              "y_high_p5 double, y_low_p95 double, y_high_p95 double")


def effect_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Standardized slopes in natural (log) units and the ±1.96 se slope band at
    the 5th and 95th percentile of each regressor."""
    z, fit = _panel_fit(spark, root)
    return effect_sizes_frame(spark, z, fit)


def describe_frame(panel: DataFrame, cols=PANEL_COLUMNS) -> DataFrame:
    long = panel.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])))
    agg = (long.groupBy("column")
           .agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
                F.max("v").alias("max")))
    return agg.select("column", "count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def panel_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each panel measure."""
    return describe_frame(market_month_panel_frame(Tables(spark, root)))


def correlations_frame(panel: DataFrame, cols=PANEL_COLUMNS) -> DataFrame:
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = panel.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double"))
                      .alias(f"{a}__{b}") for a, b in pairs])
    out = []
    for a, b in pairs:
        out.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"{a}__{b}").alias("corr")))
        if a != b:
            out.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"),
                                F.col(f"{a}__{b}").alias("corr")))
    res = row.select(F.inline(F.array(*out)))
    # corr(a, a) is 1 unless the column is constant (then NULL, as for any pair).
    return res.withColumn("corr", F.when(F.isnan("corr"), F.lit(None)).otherwise(F.col("corr")))


def panel_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlations of the panel measures."""
    return correlations_frame(market_month_panel_frame(Tables(spark, root)))


def applicant_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole regional regression job in one call: panel, standardisation,
    HC3 and clustered fixed-effects fits, collinearity and effect sizes, as one
    coefficient table per (model, term)."""
    z, fit = _panel_fit(spark, root)
    coefs = coefficient_table_frame(spark, fit)
    vif = collinearity_frame(spark, fit).select("term", "vif", "condition")
    eff = effect_sizes_frame(spark, z, fit).select("term", "natural")
    return coefs.join(vif, "term", "left").join(eff, "term", "left")
