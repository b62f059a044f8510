"""Local economies: activity placed by ZIP code, public indicators beside it, and
how far they explain the growth of applicants.

The crosswalk (one row per ZIP code), the indicators and the markets have a fixed
size.  Applicants and deliveries are counted per ZIP or market and month before
anything else, so all later steps handle a few rows per market and month.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import month_start, safe_div
from onramp.operators.scalars import with_scalars
from onramp.plans import regression
from onramp.plans.calendar import date_spine
from onramp.plans.funnel import with_duplicate_flags
from onramp.plans.regions import UNKNOWN_BAND, age_band
from onramp.sources.sinks import materialize, publish_table, scratch_path
from onramp.sources.tables import Tables

NO_MARKET = 99999
# Deliveries fulfilled without a courier of the marketplace.
NOT_COURIER = ["virtual", "shipping", "merchant_fleet"]
# Age bands of the population indicators: (label, lowest age, highest age).
POPULATION_BANDS = [("18-24", 18, 24), ("25-44", 25, 44), ("45-64", 45, 64), ("65+", 65, None)]
POPULATION_INDICATORS = {"population_18_24": "18-24", "population_25_44": "25-44",
                         "population_45_64": "45-64", "population_65plus": "65+"}
YOY = ["applicants", "unemployment", "cpi", "minimum_wage", "density"]
REGRESSORS = ["yoy_unemployment", "yoy_cpi", "yoy_minimum_wage", "yoy_density"]
REGULATED_SUFFIX = ", CA"


# ---------------------------------------------------------------------------
# activity by ZIP


def zip5(c: str) -> Column:
    """The first five characters, with leading zeros restored."""
    return F.lpad(F.substring(F.regexp_replace(c, r"^\s+|\s+$", ""), 1, 5), 5, "0")


def market_of_zip(crosswalk: DataFrame) -> DataFrame:
    """``zip``, ``state`` and the market each ZIP counts towards (NULL: none)."""
    market = F.coalesce("override_id", "market_id")
    return crosswalk.select("zip", "state",
                            F.when(market != NO_MARKET, market).cast("int").alias("market_id"))


def zip_activity_frame(t: Tables) -> DataFrame:
    places = market_of_zip(t.zip_crosswalk).select("zip", "market_id")
    apps = (t.applicants.where(F.col("country_id") == 1)
            .groupBy(zip5("zip").alias("zip"), month_start("applied_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("applicants"))
            .join(places, "zip", "left")
            .select("market_id", "month", "applicants", F.lit(0).alias("deliveries"),
                    F.lit(0).alias("active_workers")))
    stores = (t.stores.select("store_id", "is_test", zip5("zip").alias("zip"))
              .join(places, "zip", "left").select("store_id", "is_test", "market_id"))
    by_courier = F.col("fulfillment").isNull() | ~F.col("fulfillment").isin(NOT_COURIER)
    done = (t.deliveries.where(F.col("is_valid") & ~F.col("is_pickup") & by_courier)
            .select("store_id", "worker_id", month_start("created_at").alias("month"))
            .join(stores, "store_id", "left")
            .where(~F.coalesce("is_test", F.lit(False)))
            .groupBy("market_id", "month")
            .agg(F.lit(0).alias("applicants"), F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("worker_id").alias("active_workers")))
    # A union, not a join: rows without a market have to meet as well.
    return (apps.unionByName(done).groupBy("market_id", "month")
            .agg(*[F.sum(c).alias(c) for c in ("applicants", "deliveries", "active_workers")]))


def zip_market_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly applicants, deliveries and active workers per market, placed by the
    ZIP code of the applicant or store; what has no market stays in rows of its own."""
    return zip_activity_frame(Tables(spark, root))


# ---------------------------------------------------------------------------
# growth by age band


def age_band_growth_frame(applicants: DataFrame, markets: DataFrame, indicators: DataFrame
                          ) -> DataFrame:
    # One small table of counts feeds the grid, the sign-ups and the first jobs.
    cells = materialize(
        with_duplicate_flags(applicants).where(~F.col("is_duplicate"))
        .groupBy("market_id", age_band(F.col("age"), POPULATION_BANDS).alias("band"),
                 month_start("applied_date").alias("applied"),
                 month_start("first_job_date").alias("started"))
        .agg(F.count(F.lit(1)).alias("n")), "age_band_cells")
    keys = ["market_id", "band", "month"]
    signups = (cells.groupBy("market_id", "band", F.col("applied").alias("month"))
               .agg(F.sum("n").alias("signups")))
    firsts = (cells.groupBy("market_id", "band", F.col("started").alias("month"))
              .agg(F.sum("n").alias("first_jobs")))
    bands = F.array(*[F.lit(b[0]) for b in POPULATION_BANDS], F.lit(UNKNOWN_BAND))
    span = cells.agg(F.min("applied").alias("lo"), F.max("applied").alias("hi"))
    grid = (date_spine(with_scalars(cells.select("market_id").distinct(), span), "lo", "hi", "month")
            .select("market_id", F.explode(bands).alias("band"), F.col("period").alias("month")))
    label = F.create_map(*[F.lit(v) for item in POPULATION_INDICATORS.items() for v in item])
    people = (indicators.where(F.col("indicator").isin(list(POPULATION_INDICATORS))
                               & F.col("value").isNotNull())
              .groupBy(F.col("area").alias("name"), label[F.col("indicator")].alias("band"))
              .agg(F.max_by("value", "month").alias("population")))
    so_far = (Window.partitionBy("market_id", "band").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (grid.join(signups, keys, "left").join(firsts, keys, "left")
            .fillna(0, ["signups", "first_jobs"])
            .withColumns({f"cum_{c}": F.sum(c).over(so_far) for c in ("signups", "first_jobs")})
            .join(markets.select("market_id", "name"), "market_id", "left")
            .join(people, ["name", "band"], "left")
            .select(*keys, "signups", "first_jobs", "cum_signups", "cum_first_jobs", "population",
                    safe_div("cum_signups", "population").alias("share")))


def age_band_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and cumulative sign-ups and first jobs per market and age band, and the
    share of the band's population that has signed up (duplicate applications left out)."""
    t = Tables(spark, root)
    return age_band_growth_frame(t.applicants, t.markets, t.regional_indicators)


# ---------------------------------------------------------------------------
# panel with indicators


def _year_on_year(c: str) -> Column:
    """``c`` over its value twelve calendar months earlier, minus one."""
    month = F.year("month") * 12 + F.month("month")
    before = F.first(c).over(Window.partitionBy("market_id").orderBy(month).rangeBetween(-12, -12))
    return F.when(before != 0, F.col(c) / before - 1.0)


def economy_panel_frame(t: Tables) -> DataFrame:
    facts = t.regional_indicators.where(F.col("value").isNotNull())
    jobs = (facts.where(F.col("indicator") == "unemployment_rate")
            .groupBy(F.regexp_replace("area", " MSA$", "").alias("name"), "month")
            .agg(F.max("value").alias("unemployment")))
    # A market may reach into several states: the highest state value counts.
    states = market_of_zip(t.zip_crosswalk).select("market_id", "state").distinct()
    prices = (facts.where(F.col("indicator").isin("cpi", "minimum_wage"))
              .join(states, F.col("area") == F.col("state")).groupBy("market_id", "month")
              .agg(*[F.max(F.when(F.col("indicator") == c, F.col("value"))).alias(c)
                     for c in ("cpi", "minimum_wage")]))
    panel = (zip_activity_frame(t).join(t.markets.select("market_id", "name", "age18plus"), "market_id")
             .join(jobs, ["name", "month"], "left").join(prices, ["market_id", "month"], "left")
             .withColumn("density", safe_div("deliveries", "age18plus")))
    return panel.select("market_id", "month", "applicants", "deliveries", "density", "unemployment",
                        "cpi", "minimum_wage", *[_year_on_year(c).alias(f"yoy_{c}") for c in YOY])


def economy_panel(spark: SparkSession, root: str) -> DataFrame:
    """Market x month panel of applicants and delivery density with unemployment,
    consumer prices and minimum wage, and the year-on-year change of each."""
    return economy_panel_frame(Tables(spark, root))


# ---------------------------------------------------------------------------
# regression


def standardized_changes(panel: DataFrame, markets: DataFrame, excluded: str = REGULATED_SUFFIX
                         ) -> DataFrame:
    """Complete panel rows of unregulated markets without outliers, with ``z_`` columns."""
    changes = [f"yoy_{c}" for c in YOY]
    rows = (panel.dropna(subset=changes)
            .join(markets.where(~F.col("name").endswith(excluded)).select("market_id"), "market_id", "semi")
            .where(F.col("yoy_applicants").between(-4, 4) & F.col("yoy_unemployment").between(-2, 2)))
    z = regression.standardize_frame(rows, changes, log=False)
    # A change that is the same everywhere has no deviation: it stands at its mean.
    z = z.fillna(0.0, [f"z_{c}" for c in changes])
    # The fit names its response z_applicants.
    return z.withColumn("z_applicants", F.col("z_yoy_applicants"))


def fit_without_leverage_one(z: DataFrame) -> regression.FixedEffectsFit:
    """The fixed-effects fit of the rows that some other row has a say in.

    A row of leverage 1 is met exactly by an effect of its own.  The leverage of
    the others does not change without it, so a second fit is enough.
    """
    terms = [f"z_{c}" for c in REGRESSORS]
    fit = regression.fit_fixed_effects(z, terms=terms)
    shared = (fit.data.withColumn("_d", F.array(*fit.dcols))
              .where(fit.leverage() < 1 - 1e-9).select(*z.columns))
    return regression.fit_fixed_effects(shared, terms=terms)


def economy_coefficients(fit: regression.FixedEffectsFit, z: DataFrame) -> DataFrame:
    """HC3 coefficients, those in natural units, and each term's mean and deviation.
    Terms that others and the effects add up to have no coefficient."""
    spark = fit.data.sparkSession
    coefs = fit.table(fit.hc3_cov(), spark)
    # A coefficient is determined where X'X and its pseudo-inverse give back its unit vector.
    size = len(fit.terms)
    given = (fit.xtx_inv @ np.linalg.pinv(fit.xtx_inv))[:size]
    known = [t for i, t in enumerate(fit.terms) if np.allclose(given[i], np.eye(len(fit.columns))[i], atol=1e-6)]
    stats = z.agg(F.first("s_yoy_applicants").alias("s_y"), F.first(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"m_{t[2:]}").alias("mean"), F.col(f"s_{t[2:]}").alias("std"))
        for t in fit.terms])).alias("stats")).select("s_y", F.inline("stats"))
    sure = F.col("term").isin(known)
    values = ["coef", "se", "z", "p", "ci_low", "ci_high"]
    return (coefs.join(stats, "term")
            .withColumns({c: F.when(sure, F.col(c)) for c in values})
            .select(F.substring("term", 3, 100).alias("term"), *values, "mean", "std",
                    safe_div(F.col("coef") * F.col("s_y"), "std").alias("natural"), "n"))


def economy_regression(spark: SparkSession, root: str, *, excluded: str = REGULATED_SUFFIX,
                       out: str | None = None) -> DataFrame:
    """How far unemployment, prices, minimum wage and delivery density move the growth
    of applicants: least squares over markets and months with fixed effects.

    Under ``out`` (by default in the shared folder) it replaces the tables ``panel``, the
    rows used, and ``variance_inflation`` of the regressors.
    """
    out = out or scratch_path(spark, "economy_regression")
    t = Tables(spark, root)
    z = materialize(standardized_changes(economy_panel_frame(t), t.markets, excluded), "economy_panel")
    fit = fit_without_leverage_one(z)
    publish_table(fit.data.select(*z.columns), f"{out}/panel")
    publish_table(regression.collinearity_frame(spark, fit), f"{out}/variance_inflation")
    return economy_coefficients(fit, z)
