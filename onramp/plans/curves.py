"""Cost curves: least-squares fits of CPA against spend per market, shape
selection, prediction, inversion, interpolation, level markers and outlier trims.

Every fit is a Spark aggregate of moments per ``(market_id, kind)``: no data
reaches the driver and one job fits every market and every shape.  Single-
regressor shapes use Spark's numerically stable ``regr_*`` / ``covar_pop``
aggregates on the transformed regressor.  The quadratic fit solves the 2 x 2
centred normal equations from covariance aggregates, with spend scaled by its
per-market maximum first, because spend reaches 1e7 and is squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import finite, round_half_even, safe_div
from onramp.operators.relational import average_rank_share, quantile_bins
from onramp.plans import cohorts
from onramp.sources.sinks import materialize
from onramp.sources.tables import Tables

KINDS = ["linear", "log", "power", "quadratic", "exp"]
# Further one-regressor shapes, fitted on request: ln(x + shift) and the Hill
# curve x^h / (k^h + x^h), each with fixed parameters.
EXTRA_KINDS = ["log_shift", "hill"]
SHAPE_ORDER = KINDS + ["saturating"] + EXTRA_KINDS
POWER = 2.0
LOG_SHIFT = 1.0
HILL_H = 1.0
HILL_K = 1.0
GRID_POINTS = 25
PREDICT_POINTS = 500
MIN_ROWS = 3
# Digits of R² compared when picking the best saturation scale.
R2_TIE_DIGITS = 12
SOLUTION = ["a", "b", "c", "r2"]


def fit_data(spark: SparkSession, root: str) -> DataFrame:
    """(market_id, week, x = paid spend, y = CPA, applicants) with finite x and y;
    ``applicants`` can serve as a fit weight."""
    t = Tables(spark, root)
    return fit_points(cohorts.acquisition_cost_frame(t.spend, t.applicants))


def fit_points(costs: DataFrame) -> DataFrame:
    return (costs.select("market_id", "week", F.col("paid_spend").cast("double").alias("x"),
                       F.col("cpa").alias("y"), F.col("applicants").cast("double"))
            .where(finite(F.col("x")) & finite(F.col("y"))))


def basis(kind: str, x: Column, s: Column | None = None, p: float = POWER) -> Column:
    """The transformed regressor of a one-regressor shape (NULL where undefined)."""
    if kind == "linear":
        return x
    if kind == "log":
        return F.when(x > 0, F.ln(x))
    if kind == "power":
        return F.pow(x, F.lit(p))
    if kind == "exp":
        return F.exp(safe_div(x, s))
    if kind == "saturating":
        return 1.0 - F.exp(-s * x)
    if kind == "log_shift":
        return F.when(x + LOG_SHIFT > 0, F.ln(x + LOG_SHIFT))
    if kind == "hill":
        xh = F.pow(x, F.lit(HILL_H))
        return F.when(x >= 0, safe_div(xh, F.pow(F.lit(HILL_K), F.lit(HILL_H)) + xh))
    raise ValueError(kind)


def _r2(cov_uy: Column, var_u: Column, var_y: Column) -> Column:
    """Share of variance explained; 1 for a constant y, NULL for a constant regressor."""
    return (F.when(var_u <= 0, F.lit(None).cast("double"))
             .when(var_y <= 0, F.lit(1.0))
             .otherwise(cov_uy * cov_uy / (var_u * var_y)))


def _weighted_moments(d: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Weighted centred moments: weighted means first, then weighted sums of
    centred products (one small per-group row joined back), which keeps
    precision when the regressor is large."""
    w = F.col(weight)
    d = d.where(w.isNotNull() & (w > 0))
    sw = F.sum(w)
    means = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("k").alias("k"), sw.alias("sw"),
        (F.sum(w * F.col("u")) / sw).alias("mu"), (F.sum(w * F.col("v")) / sw).alias("mv"),
        (F.sum(w * F.col("y")) / sw).alias("my"))
    c = {n: F.col(n) - F.col(m) for n, m in (("u", "mu"), ("v", "mv"), ("y", "my"))}
    j = d.drop("k").join(means, keys)

    def wavg(e: Column) -> Column:
        return F.sum(w * e) / F.first("sw")
    return j.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("k").alias("k"), F.first("mu").alias("mu"),
        F.first("mv").alias("mv"), F.first("my").alias("my"),
        wavg(c["u"] * c["u"]).alias("suu"), wavg(c["v"] * c["v"]).alias("svv"),
        wavg(c["u"] * c["v"]).alias("suv"), wavg(c["u"] * c["y"]).alias("suy"),
        wavg(c["v"] * c["y"]).alias("svy"), wavg(c["y"] * c["y"]).alias("syy"))


def _moments(df: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    """Centred moments of (u, v, y) per group, ``v`` only used by the quadratic
    shape; weighted by column ``weight`` when given (rows without a positive
    weight are left out)."""
    d = df.where(F.col("u").isNotNull() & finite(F.col("u")))
    if weight is not None:
        return _weighted_moments(d, keys, weight)
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("k").alias("k"),
        F.avg("u").alias("mu"), F.avg("v").alias("mv"), F.avg("y").alias("my"),
        F.var_pop("u").alias("suu"), F.var_pop("v").alias("svv"),
        F.covar_pop("u", "v").alias("suv"), F.covar_pop("u", "y").alias("suy"),
        F.covar_pop("v", "y").alias("svy"), F.var_pop("y").alias("syy"))


def _simple_solution() -> list[Column]:
    """(a, b, c, r2) of y = a + b u from the moments."""
    ok = (F.col("n") >= MIN_ROWS) & (F.col("suu") > 0)
    b = F.when(ok, safe_div("suy", "suu"))
    return [F.when(ok, F.col("my") - b * F.col("mu")), b, F.lit(None).cast("double"),
            F.when(ok, _r2(F.col("suy"), F.col("suu"), F.col("syy")))]


def _quadratic_solution() -> list[Column]:
    """(a, b, c, r2) of y = a + b x + c x² from moments of u = x/k, v = u²."""
    det = F.col("suu") * F.col("svv") - F.col("suv") * F.col("suv")
    ok = (F.col("n") >= MIN_ROWS) & (F.abs(det) > 1e-12 * F.col("suu") * F.col("svv"))
    b1 = safe_div(F.col("svv") * F.col("suy") - F.col("suv") * F.col("svy"), det)
    c1 = safe_div(F.col("suu") * F.col("svy") - F.col("suv") * F.col("suy"), det)
    a = F.col("my") - b1 * F.col("mu") - c1 * F.col("mv")
    explained = b1 * F.col("suy") + c1 * F.col("svy")
    r2 = F.when(F.col("syy") <= 0, F.lit(1.0)).otherwise(safe_div(explained, F.col("syy")))
    return [F.when(ok, a), F.when(ok, safe_div(b1, F.col("k"))),
            F.when(ok, safe_div(c1, F.col("k") * F.col("k"))), F.when(ok, r2)]


def _simple_fit(df: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """OLS of y on one transformed regressor ``u`` per group."""
    m = _moments(df.withColumns({"v": F.lit(None).cast("double"), "k": F.lit(1.0)}), keys)
    return m.select(*keys, F.lit(kind).alias("kind"), "n",
                    *[c.alias(nm) for c, nm in zip(_simple_solution(), SOLUTION)])


def fit_curves(data: DataFrame, kinds=KINDS, keys=("market_id",), p: float = POWER,
               weight: str | None = None) -> DataFrame:
    """One row per (market, kind): n, a, b, c, s, r2, all shapes in one aggregate.

    With ``weight`` (a column of ``data``) the fit is weighted least squares and
    R² the weighted share of variance explained.

    Each data row is exploded once per shape with that shape's regressor; the
    per-market maximum spend (for the exp scale and to scale the quadratic) is
    a window over the market's rows.
    """
    keys = list(keys)
    kinds = list(kinds)
    mx = F.max("x").over(Window.partitionBy(*keys))
    d = (data.withColumn("max_x", mx)
         .withColumn("k", F.when(F.abs(F.col("max_x")) > 0, F.abs(F.col("max_x")))
                     .otherwise(F.lit(1.0)))
         .withColumn("s_exp", F.col("max_x") / 10.0)
         .withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds]))))
    kind = F.col("kind")
    x = F.col("x")
    u = (F.when(kind == "quadratic", x / F.col("k"))
          .when(kind == "exp", basis("exp", x, F.col("s_exp"), p)))
    for k in kinds:
        if k not in ("quadratic", "exp"):
            u = u.when(kind == k, basis(k, x, None, p))
    d = d.withColumns({"u": u, "v": F.when(kind == "quadratic", F.pow(x / F.col("k"), 2))})
    m = _moments(d, keys + ["kind", "s_exp"], weight)
    simple = _simple_solution()
    quad = _quadratic_solution()
    sol = [F.when(kind == "quadratic", q).otherwise(s_) for q, s_ in zip(quad, simple)]
    fit = m.select(*keys, "kind", "n", *[c.alias(nm) for c, nm in zip(sol, SOLUTION)],
                   F.when(kind == "exp", F.col("s_exp")).alias("s"))
    # Every (market, kind) present, with NULL parameters below MIN_ROWS.
    grid = (data.select(*keys).distinct()
            .withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds]))))
    return (grid.join(fit, keys + ["kind"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .select(*keys, "kind", "n", "a", "b", "c", "s", "r2"))


def cpa_curve_fit(spark: SparkSession, root: str, *, kinds=KINDS, weight: str | None = None
                  ) -> DataFrame:
    """Least-squares fit of weekly CPA against weekly paid spend per market for
    each curve shape, with n, coefficients and R² (weighted by a column such
    as ``applicants`` when ``weight`` is given)."""
    return fit_curves(fit_data(spark, root), kinds, weight=weight).select(
        "market_id", "kind", "n", "a", "b", "c", "r2")


def scale_search_frame(data: DataFrame, keys=("market_id",), points: int = GRID_POINTS
                       ) -> DataFrame:
    """Best saturation scale of ``y = a + b (1 - exp(-s x))`` over a geometric grid."""
    keys = list(keys)
    pos = (data.where(F.col("x") > 0).groupBy(*keys)
           .agg(F.max("x").alias("mx"), F.percentile("x", 0.5).alias("med")))
    lo = safe_div(F.lit(1.0), 10.0 * F.col("mx"))
    hi = safe_div(F.lit(10.0), F.col("med"))
    grid = pos.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("gi"),
                      lo.alias("lo"), hi.alias("hi"))
    grid = grid.withColumn(
        "s", F.col("lo") * F.pow(safe_div("hi", "lo"), F.col("gi") / float(points - 1)))
    d = data.join(grid, keys).withColumn("u", basis("saturating", F.col("x"), F.col("s")))
    fits = _simple_fit(d, "saturating", keys + ["gi", "s"])
    # R² equal up to rounding noise (a perfect fit at every scale) is a tie,
    # which the first grid value wins.
    best = (fits.where(F.col("r2").isNotNull()).groupBy(*keys)
            .agg(F.max(F.struct(F.round("r2", R2_TIE_DIGITS).alias("r2r"),
                                (-F.col("gi")).alias("ng"), F.col("r2"), F.col("s"), F.col("a"),
                                F.col("b"))).alias("w")))
    rows = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    j = rows.join(best, keys, "left")
    ok = F.col("rows") >= MIN_ROWS
    return j.select(*keys, *[F.when(ok, F.col(f"w.{c}")).alias(c) for c in ("s", "a", "b", "r2")])


def curve_scale_search(spark: SparkSession, root: str) -> DataFrame:
    """Saturation scale with the best R² over 25 geometric grid values per market."""
    return scale_search_frame(fit_data(spark, root))


def best_curve_frame(data: DataFrame, kinds=KINDS) -> DataFrame:
    fits = fit_curves(data, kinds).select("market_id", "kind", "a", "b", "c", "s", "r2")
    sat = scale_search_frame(data).select("market_id", F.lit("saturating").alias("kind"), "a",
                                          "b", F.lit(None).cast("double").alias("c"), "s", "r2")
    order = F.create_map(*[x for i, k in enumerate(SHAPE_ORDER) for x in (F.lit(k), F.lit(i))])
    cands = fits.unionByName(sat).withColumn("pos", F.element_at(order, F.col("kind")))
    # Highest rounded R² first, then shape order; failed fits (NULL R²) last.
    w = Window.partitionBy("market_id").orderBy(F.round("r2", 4).desc_nulls_last(), "pos")
    return (cands.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
            .select("market_id", "kind", "a", "b", "c", "s", "r2"))


def best_curve_selection(spark: SparkSession, root: str) -> DataFrame:
    """Per market, the curve shape with the highest R² rounded to four places
    (list order breaks ties), with its parameters."""
    return best_curve_frame(fit_data(spark, root))


def evaluate(kind: Column, a: Column, b: Column, c: Column, s: Column, x: Column,
             p: float = POWER) -> Column:
    """y of a stored model at x; NULL where the formula is undefined."""
    return (F.when(kind == "linear", a + b * x)
             .when(kind == "log", F.when(x > 0, a + b * F.ln(F.when(x > 0, x))))
             .when(kind == "power", a + b * F.pow(x, F.lit(p)))
             .when(kind == "quadratic", a + b * x + c * x * x)
             .when(kind == "exp", a + b * F.exp(safe_div(x, s)))
             .when(kind == "saturating", a + b * (1.0 - F.exp(-s * x)))
             .when(kind == "log_shift", a + b * basis("log_shift", x))
             .when(kind == "hill", a + b * basis("hill", x)))


def prediction_grid(data: DataFrame, points: int = PREDICT_POINTS) -> DataFrame:
    """``points`` evenly spaced x from each market's min to max observed spend."""
    rng = data.groupBy("market_id").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    g = rng.select("market_id", "lo", "hi", i)
    x = F.when(F.col("hi") > F.col("lo"),
               F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("i") / float(points - 1)
               ).otherwise(F.col("lo"))
    return g.select("market_id", x.alias("x")).distinct()


def predict_frame(models: DataFrame, points: DataFrame) -> DataFrame:
    j = points.join(models, "market_id")
    y = evaluate(F.col("kind"), F.col("a"), F.col("b"), F.col("c"), F.col("s"), F.col("x"))
    return j.select("market_id", "x", y.alias("y"))


def chain_predictions(models: list[DataFrame], points: DataFrame) -> DataFrame:
    """Feed each model's prediction into the next as its x (for example spend
    to marginal cost per new worker to marginal cost per hour): one row per
    (market_id, x) of ``points`` with ``y_1 .. y_n``, the output of each stage."""
    out = points.select("market_id", "x").withColumn("_in", F.col("x"))
    for i, m in enumerate(models, start=1):
        stage = predict_frame(m, out.select("market_id", F.col("_in").alias("x")).distinct())
        out = (out.join(stage.withColumnsRenamed({"x": "_in", "y": f"y_{i}"}),
                        ["market_id", "_in"], "left")
               .withColumn("_in", F.col(f"y_{i}")))
    return out.drop("_in")


def curve_prediction(spark: SparkSession, root: str, *, points: DataFrame | None = None
                     ) -> DataFrame:
    """Each market's chosen curve evaluated on given x values or a 500-point
    grid spanning its observed spend."""
    data = fit_data(spark, root)
    pts = points if points is not None else prediction_grid(data)
    return predict_frame(best_curve_frame(data), pts)


def invert(kind: Column, a: Column, b: Column, c: Column, s: Column, y: Column,
           p: float = POWER) -> Column:
    """x > 0 with model(x) = y, NULL when none exists or the slope is 0."""
    r = F.when(b != 0, (y - a) / F.when(b != 0, b))
    lin = r
    log = F.exp(r)
    pw = F.when(r >= 0, F.pow(F.when(r >= 0, r), F.lit(1.0 / p)))
    ex = F.when(r > 0, s * F.ln(F.when(r > 0, r)))
    sat = F.when(r < 1, safe_div(-F.ln(1.0 - F.when(r < 1, r)), s))
    log_shift = F.exp(r) - LOG_SHIFT
    hill = F.when((r >= 0) & (r < 1), F.lit(HILL_K) * F.pow(
        safe_div(r, 1.0 - F.when(r < 1, r)), F.lit(1.0 / HILL_H)))
    # Quadratic: the largest positive real root of c x² + b x + (a - y) = 0.
    disc = b * b - 4.0 * c * (a - y)
    sq = F.sqrt(F.when(disc >= 0, disc))
    r1 = safe_div(-b + sq, 2.0 * c)
    r2 = safe_div(-b - sq, 2.0 * c)
    best = F.greatest(F.when(r1 > 0, r1), F.when(r2 > 0, r2))
    quad = F.when(c == 0, lin).when(disc >= 0, best)
    x = (F.when(kind == "linear", lin).when(kind == "log", log).when(kind == "power", pw)
          .when(kind == "quadratic", quad).when(kind == "exp", ex)
          .when(kind == "saturating", sat).when(kind == "log_shift", log_shift)
          .when(kind == "hill", hill))
    return F.when((x > 0) & finite(x), x)


def quadratic_roots(a: Column, b: Column, c: Column, y: Column) -> Column:
    """Both real roots of ``a + b x + c x² = y`` as an array (empty when there is
    none; one element when c is 0)."""
    disc = b * b - 4.0 * c * (a - y)
    sq = F.sqrt(F.when(disc >= 0, disc))
    two = F.array(safe_div(-b + sq, 2.0 * c), safe_div(-b - sq, 2.0 * c))
    lin = F.array(F.when(b != 0, (y - a) / F.when(b != 0, b)))
    return F.array_compact(F.when(c == 0, lin).when(disc >= 0, F.array_distinct(two))
                           .otherwise(F.array().cast("array<double>")))


def invert_frame(models: DataFrame, targets: DataFrame, roots: str = "largest") -> DataFrame:
    """x giving each target y on its market's model.  With ``roots="both"`` a
    quadratic model yields one row per real root (positive or not) instead of
    its largest positive root."""
    j = targets.join(models, "market_id", "left")
    x = invert(F.col("kind"), F.col("a"), F.col("b"), F.col("c"), F.col("s"), F.col("y"))
    if roots == "both":
        quad = F.col("kind") == "quadratic"
        rs = quadratic_roots(F.col("a"), F.col("b"), F.col("c"), F.col("y"))
        x = F.explode_outer(F.when(quad, rs).otherwise(F.array(x)))
    return j.select("market_id", "y", x.alias("x"))


def curve_inversion(spark: SparkSession, root: str, *, targets: DataFrame | None = None
                    ) -> DataFrame:
    """Spend giving a target value on each market's chosen curve (default
    targets: each market's mean observed CPA), NULL when out of range."""
    data = fit_data(spark, root)
    if targets is None:
        targets = data.groupBy("market_id").agg(F.avg("y").alias("y"))
    return invert_frame(best_curve_frame(data), targets)


def interpolate_frame(curve: DataFrame, targets: DataFrame) -> DataFrame:
    """Piecewise-linear lookup, clamped at both ends.

    Curve points and targets are unioned and ordered by x per market; each
    target takes the nearest point at or below and at or above it as the running
    last point in ascending and in descending order.
    """
    pts = curve.where(F.col("y").isNotNull()).select(
        "market_id", "x", F.col("y").alias("py"), F.lit(0).alias("is_target"))
    tg = targets.select("market_id", "x", F.lit(None).cast("double").alias("py"),
                        F.lit(1).alias("is_target"))
    u = pts.unionByName(tg).withColumn("px", F.when(F.col("is_target") == 0, F.col("x")))
    order = Window.partitionBy("market_id").orderBy("x", "is_target")
    below = order.rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("market_id").orderBy(F.desc("x"), "is_target").rowsBetween(
        Window.unboundedPreceding, 0)
    u = u.withColumns({
        "x0": F.last("px", ignorenulls=True).over(below),
        "y0": F.last("py", ignorenulls=True).over(below),
        "x1": F.last("px", ignorenulls=True).over(above),
        "y1": F.last("py", ignorenulls=True).over(above),
    })
    t = u.where(F.col("is_target") == 1)
    frac = safe_div(F.col("x") - F.col("x0"), F.col("x1") - F.col("x0"))
    y = (F.when(F.col("x0").isNull(), F.col("y1")).when(F.col("x1").isNull(), F.col("y0"))
          .when(F.col("x1") == F.col("x0"), F.col("y0"))
          .otherwise(F.col("y0") + (F.col("y1") - F.col("y0")) * frac))
    return t.select("market_id", "x", y.alias("y"))


def curve_interpolation(spark: SparkSession, root: str, *, targets: DataFrame | None = None
                        ) -> DataFrame:
    """Linear interpolation on each market's predicted curve at target spend
    values (default: the observed weekly spend), clamped at the ends."""
    data = fit_data(spark, root)
    curve = predict_frame(best_curve_frame(data), prediction_grid(data))
    if targets is None:
        targets = data.select("market_id", "x").distinct()
    return interpolate_frame(curve, targets)


def level_markers_frame(marginal: DataFrame, value: str = "m_wad", step: float = 10.0
                        ) -> DataFrame:
    lv = marginal.withColumn("level", round_half_even(F.col(value), step))
    return (lv.where(F.col("level").isNotNull()).groupBy("market_id", "level")
            .agg(F.min(F.struct(F.col("spend"), F.col(value).alias("v"))).alias("m"))
            .select("market_id", "level", F.col("m.spend").alias("spend"),
                    F.col("m.v").alias(value)))


def cost_level_markers(spark: SparkSession, root: str, *, step: float = 10.0) -> DataFrame:
    """Lowest-spend scenario at each marginal cost per active worker-week level."""
    rollup = cohorts.scenario_rollup_frame(Tables(spark, root).forecast_cube)
    return level_markers_frame(cohorts.marginal_cost_frame(rollup), "m_wad", step)


def binned_trim_frame(rows: DataFrame, bins: int = 5, keep: float = 0.9) -> DataFrame:
    d = quantile_bins(rows, "x", bins, ["market_id"])
    d = average_rank_share(d, "y", ["market_id", "bin"])
    return d.where(F.col("rank_share") <= keep).drop("rank_share")


def binned_trim(spark: SparkSession, root: str, *, keep: float = 0.9) -> DataFrame:
    """Weekly rows kept after trimming, within five spend quantile bins per
    market, those whose CPA rank share exceeds ``keep``."""
    t = Tables(spark, root)
    acq = cohorts.acquisition_cost_frame(t.spend, t.applicants)
    rows = (acq.where(F.col("paid_spend").isNotNull() & F.col("cpa").isNotNull())
            .select("market_id", "week", "paid_spend", F.col("paid_spend").cast("double").alias("x"),
                    F.col("cpa").alias("y")))
    return binned_trim_frame(rows, keep=keep).select(
        "market_id", "week", "paid_spend", F.col("y").alias("cpa"), "bin")


# ---------------------------------------------------------------------------
# the whole cost-curve job


def written_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Fit data and landing counts, each a few rows per market and week.

    Written once, because the fits and projections read them many times; ``applicants`` and
    ``spend`` themselves are read once.
    """
    landings = materialize(cohorts.cohort_landings(t.applicants), "landings")
    costs = cohorts.cost_of_weeks_frame(t.spend, cohorts.weekly_of_landings(landings))
    return materialize(fit_points(costs), "fit_points"), landings


def forecast_at(forecast: Column, spend: Column) -> Column:
    """New workers that a market's forecast scenarios expect at ``spend``: on a straight line
    between the next cheaper and the next dearer one, NULL beyond them."""
    below = F.try_element_at(F.filter(forecast, lambda s: s.spend <= spend), F.lit(-1))
    above = F.try_element_at(F.filter(forecast, lambda s: s.spend >= spend), F.lit(1))
    share = F.coalesce(safe_div(spend - below.spend, above.spend - below.spend), F.lit(0.0))
    return below.new_workers + (above.new_workers - below.new_workers) * share


def global_cost_curve_frame(t: Tables, points: int = 50,
                            horizon: int = cohorts.MAX_H) -> DataFrame:
    """Spend grid -> CPA -> applicants -> projected outcomes -> marginal costs.

    Per market: the best CPA curve is evaluated on ``points`` spend levels over
    the observed range; spend / CPA gives incremental applicants, as the fitted CPA
    is already per incremental applicant; new workers, active worker-weeks and hours come
    from the landing x retention convolution; marginal costs are differences
    between consecutive spend levels, converted to cost per worker-week and
    per hour at 26 and 52 weeks.  ``forecast_new_workers`` is what the forecast
    scenarios expect at the same spend, to hold the curve against.
    """
    data, landings = written_inputs(t)
    models = best_curve_frame(data)
    grid = prediction_grid(data, points)
    curve = predict_frame(models, grid).withColumnRenamed("x", "spend").withColumnRenamed("y", "cpa")
    plans = curve.select("market_id", "spend", "cpa",
                         F.when(F.col("cpa") > 0, safe_div("spend", "cpa")).alias("applicants"))
    # One retention pass to 259 weeks serves both the kernels (t <= horizon;
    # each tenure's value does not depend on the longest tenure kept) and the
    # lifetime unit ratios.
    retention = materialize(cohorts.retention_curve_frame(t.deliveries, max_t=259), "retention")
    k = cohorts.projection_kernels(cohorts.curve_of_landings(landings),
                                   retention.where(F.col("t") <= horizon), horizon)
    ratios = cohorts.unit_ratios(retention)
    scenarios = (cohorts.scenario_rollup_frame(t.forecast_cube).groupBy("market_id")
                 .agg(F.array_sort(F.collect_list(F.struct("spend", "new_workers"))).alias("forecast")))
    j = (plans.join(k, "market_id", "left").join(ratios, "market_id", "left")
         .join(scenarios, "market_id", "left"))
    j = j.withColumns({
        "new_workers": F.col("applicants") * F.col("k_new"),
        "wad": F.col("applicants") * F.col("k_wad"),
    }).withColumn("hours", F.col("wad") * cohorts.HOURS_PER_WAD)
    order = Window.partitionBy("market_id").orderBy("spend")
    d_spend = F.col("spend") - F.lag("spend").over(order)
    margins = {f"m_{o}": F.when((F.col(o) - F.lag(o).over(order)) != 0,
                                safe_div(d_spend, F.col(o) - F.lag(o).over(order)))
               for o in ("new_workers", "wad", "hours")}
    j = j.withColumns(margins)
    return j.select(
        "market_id", "spend", "cpa", F.col("applicants").alias("incremental_applicants"),
        "new_workers", "wad", "hours", forecast_at(F.col("forecast"), F.col("spend")).alias("forecast_new_workers"),
        "m_new_workers", "m_wad", "m_hours",
        safe_div("m_new_workers", "wpw_26").alias("cpwad_26"),
        safe_div("m_new_workers", "wpw_52").alias("cpwad_52"),
        (safe_div("m_new_workers", "wpw_26") / cohorts.HOURS_PER_WAD).alias("cph_26"),
        (safe_div("m_new_workers", "wpw_52") / cohorts.HOURS_PER_WAD).alias("cph_52"))


def global_cost_curve(spark: SparkSession, root: str, *, points: int = 50) -> DataFrame:
    """The whole cost-curve job for every market in one plan: fit, project over
    a spend grid, difference to marginal costs and convert units."""
    return global_cost_curve_frame(Tables(spark, root), points)


def plan_evaluation_frame(t: Tables, plans: DataFrame | None = None,
                          factor: float = cohorts.INCREMENTALITY, horizons=range(0, 13)
                          ) -> DataFrame:
    """Spend plans -> predicted CPA -> applicants (raw and incremental) ->
    outcomes averaged over projection horizons 0-12.

    The fitted CPA is per incremental applicant, of whom there are ``factor``
    for each applicant.
    """
    data, landings = written_inputs(t)
    models = best_curve_frame(data)
    if plans is None:
        plans = prediction_grid(data, 10).withColumnRenamed("x", "spend")
    p = predict_frame(models, plans.withColumnRenamed("spend", "x")).select(
        "market_id", F.col("x").alias("spend"), F.col("y").alias("cpa"))
    p = p.withColumn("incremental_applicants", F.when(F.col("cpa") > 0, safe_div("spend", "cpa")))
    p = p.withColumn("applicants", F.col("incremental_applicants") / F.lit(factor))
    landing = cohorts.curve_of_landings(landings)
    retention = materialize(cohorts.retention_curve_frame(t.deliveries), "retention")
    ks = cohorts.projection_kernels_by_horizon(landing, retention, horizons)
    mean_k = ks.groupBy("market_id").agg(F.avg("k_new").alias("k_new"),
                                         F.avg("k_wad").alias("k_wad"))
    j = p.join(mean_k, "market_id", "left")
    wad = F.col("incremental_applicants") * F.col("k_wad")
    return j.select("market_id", "spend", "cpa", "applicants", "incremental_applicants",
                    (F.col("incremental_applicants") * F.col("k_new")).alias("new_workers"),
                    wad.alias("wad"), (wad * cohorts.HOURS_PER_WAD).alias("hours"))


def plan_evaluation(spark: SparkSession, root: str, *, plans: DataFrame | None = None
                    ) -> DataFrame:
    """Spend plans (default: ten levels over each market's observed spend)
    evaluated to CPA, applicants and mean projected outcomes over horizons 0-12."""
    return plan_evaluation_frame(Tables(spark, root), plans)

