"""Forecast plans spread over the calendar, and how well such projections held.

Both jobs reduce applicants and deliveries to the landing and retention curves
(at most 53 points per market) first; what is projected from there on is a few
rows per market and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import safe_div, week_start, weeks_between
from onramp.operators.relational import with_total
from onramp.operators.scalars import with_scalars
from onramp.plans import cohorts
from onramp.plans.calendar import date_spine
from onramp.plans.cohorts import ALL_MARKETS, HOURS_PER_WAD, MAX_H
from onramp.sources.sinks import materialize
from onramp.sources.tables import Tables

BACKTEST_HORIZONS = (26, 52)


# ---------------------------------------------------------------------------
# projection by calendar week


def weekly_kernel(landing: DataFrame, retention: DataFrame, top: int = MAX_H) -> DataFrame:
    """What one applicant adds k weeks later, per market: ``new`` = landing[k] and
    ``active`` = the sum of landing[i] x retention[j] over i + j = k."""
    curve = (retention.where(F.col("t").between(0, top)).groupBy("market_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("t", "retention"))).alias("curve")))
    pairs = (landing.where(F.col("h").between(0, top)).select("market_id", "h", "landing")
             .join(curve, "market_id", "left")
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(top) - F.col("h")))))
    kept = F.coalesce(F.try_element_at("curve", F.col("j")), F.lit(0.0))
    return (pairs.groupBy("market_id", (F.col("h") + F.col("j")).alias("k"))
            .agg(F.sum(F.when(F.col("j") == 0, F.col("landing")).otherwise(0.0)).alias("new"),
                 F.sum(F.col("landing") * kept).alias("active")))


def weekly_projection_frame(cube: DataFrame, landing: DataFrame, retention: DataFrame,
                            top: int = MAX_H, hours_per_wad: float = HOURS_PER_WAD) -> DataFrame:
    plans = (cohorts.latest_snapshot_frame(cube).where(F.col("horizon_spend") == 0)
             .groupBy("market_id", "scenario", "active_week")
             .agg(F.coalesce(F.sum("applicants"), F.lit(0.0)).alias("planned")))
    spread = (plans.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(top))))
              .join(weekly_kernel(landing, retention, top), ["market_id", "k"], "left")
              .groupBy("market_id", "scenario",
                       F.date_add("active_week", F.col("k") * 7).alias("week"))
              .agg(F.sum(F.when(F.col("k") == 0, F.col("planned"))).alias("applicants"),
                   F.sum(F.col("planned") * F.col("new")).alias("new_workers"),
                   F.sum(F.col("planned") * F.col("active")).alias("active_workers")))
    # Plans may lie more than a year apart: the grid fills the weeks between them.
    span = plans.groupBy("market_id", "scenario").agg(
        F.min("active_week").alias("lo"), F.date_add(F.max("active_week"), 7 * top).alias("hi"))
    grid = (date_spine(span, "lo", "hi", "week")
            .select("market_id", "scenario", F.col("period").alias("week")))
    weeks = (grid.join(spread, ["market_id", "scenario", "week"], "left")
             .fillna(0.0, ["applicants", "new_workers", "active_workers"]))
    so_far = (Window.partitionBy("market_id", "scenario").orderBy("week")
              .rowsBetween(Window.unboundedPreceding, 0))
    return weeks.select("market_id", "scenario", "week", "applicants", "new_workers",
                        "active_workers", (F.col("active_workers") * hours_per_wad).alias("hours"),
                        F.sum("new_workers").over(so_far).alias("cum_new_workers"))


def weekly_projection(spark: SparkSession, root: str) -> DataFrame:
    """New workers, active workers and hours of each calendar week that follow from
    a forecast scenario's planned applicants, to show when its spend pays off."""
    t = Tables(spark, root)
    return weekly_projection_frame(t.forecast_cube, cohorts.landing_curve_frame(t.applicants),
                                   cohorts.retention_curve_frame(t.deliveries))


# ---------------------------------------------------------------------------
# backtest


def _mature(df: DataFrame, last_week: DataFrame, horizons) -> DataFrame:
    """One row per horizon that each row's ``cohort`` has lived through by the last week."""
    ages = F.array(*[F.lit(h) for h in horizons])
    lived = F.filter(ages, lambda h: F.col("cohort") <= F.date_sub(F.col("last_week"), h * 7))
    return with_scalars(df, last_week).withColumn("horizon", F.explode(lived)).drop("last_week")


def cohort_activity(applicants: DataFrame, weeks: DataFrame, top: int = MAX_H) -> DataFrame:
    """``active``: workers of each applicant cohort active h weeks after it, per market and
    pooled.  A worker with several applications in a cohort counts once per market."""
    members = (applicants.where(F.col("worker_id").isNotNull())
               .groupBy("worker_id", week_start("applied_date").alias("cohort"))
               .agg(F.collect_set("market_id").alias("markets")))
    h = weeks_between(F.col("cohort"), F.col("week"))
    everywhere = F.concat(F.array(F.lit(ALL_MARKETS)), F.col("markets"))
    return (members.join(weeks.select("worker_id", "week"), "worker_id").withColumn("h", h)
            .where(F.col("h").between(0, top - 1))
            .withColumn("market_id", F.explode(everywhere))
            .groupBy("market_id", "cohort", "h").agg(F.count(F.lit(1)).alias("active")))


def projection_backtest_frame(applicants: DataFrame, deliveries: DataFrame,
                              horizons=BACKTEST_HORIZONS) -> DataFrame:
    # Each written once, as the curves and the actual outcomes both come from them.
    landings = materialize(cohorts.cohort_landings(applicants), "cohort_landings")
    weeks = materialize(cohorts.worker_weeks(deliveries), "worker_weeks")
    last_week = weeks.agg(F.max("week").alias("last_week"))
    within = F.col("h") < F.col("horizon")
    started = (_mature(with_total(landings, "market_id", ALL_MARKETS, ["n"]), last_week, horizons)
               .groupBy("market_id", "horizon")
               .agg(F.countDistinct("cohort").alias("cohorts"), F.sum("n").alias("applicants"),
                    F.sum(F.when(within, F.col("n")).otherwise(0)).alias("actual_new")))
    active = (_mature(cohort_activity(applicants, weeks, max(horizons)), last_week, horizons)
              .where(within).groupBy("market_id", "horizon")
              .agg(F.sum("active").alias("actual_active")))
    # Weeks 0 to H - 1 are the kernels up to H - 1.
    landing = cohorts.curve_from_rates(cohorts.rates_of_landings(landings), "h", "landing")
    retention = cohorts.curve_from_rates(cohorts.rates_of_weeks(weeks), "t", "retention")
    kernels = (cohorts.projection_kernels_by_horizon(landing, retention, [h - 1 for h in horizons])
               .withColumn("horizon", F.col("horizon") + 1))
    both = (started.join(active, ["market_id", "horizon"], "left")
            .join(kernels, ["market_id", "horizon"], "left")
            .withColumns({"actual_active": F.coalesce("actual_active", F.lit(0)),
                          "projected_new": F.col("applicants") * F.coalesce("k_new", F.lit(0.0)),
                          "projected_active": F.col("applicants") * F.coalesce("k_wad", F.lit(0.0))}))
    return both.select(
        F.col("market_id").cast("int"), "horizon", "cohorts", "applicants", "actual_new",
        "projected_new", safe_div("actual_new", "projected_new").alias("factor_new"),
        "actual_active", "projected_active",
        safe_div("actual_active", "projected_active").alias("factor_active"))


def projection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What mature applicant cohorts really did against what the curves project for
    them after 26 and 52 weeks; the factors correct each market's forecast."""
    t = Tables(spark, root)
    return projection_backtest_frame(t.applicants, t.deliveries)
