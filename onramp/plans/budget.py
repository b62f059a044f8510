"""Where marketing money pays back: per acquisition channel, and split over the markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import safe_div, week_start, weeks_between
from onramp.operators.scalars import with_scalars
from onramp.plans.cohorts import ALL_MARKETS, scenario_rollup_frame
from onramp.sources.tables import Tables

PAYBACK_WEEKS = 26


def channel_payback_frame(spend: DataFrame, applicants: DataFrame, shifts: DataFrame,
                          weeks: int = PAYBACK_WEEKS) -> DataFrame:
    """Spend, applicants and what they worked within ``weeks`` of applying, per market and channel.

    Only application weeks that lie at least ``weeks`` before the last shift's week count, so
    every applicant had the whole time.  Shifts are summed per worker and week before they
    meet the applicants.
    """
    channel = F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")).alias("channel")
    last = shifts.agg(week_start(F.max("check_in")).alias("last_week"))

    def mature(df: DataFrame) -> DataFrame:
        return with_scalars(df, last).where(F.date_add("week", 7 * weeks) <= F.col("last_week"))

    paid = (mature(spend.select("market_id", channel, week_start("spend_date").alias("week"), "amount"))
            .groupBy("market_id", "channel").agg(F.sum("amount").alias("spend")))
    cohort = mature(applicants.select("applicant_id", "worker_id", "first_job_date", "market_id", channel,
                                      week_start("applied_date").alias("week")))
    started = weeks_between("week", week_start("first_job_date")).between(0, weeks - 1)
    people = cohort.groupBy("market_id", "channel").agg(
        F.count("applicant_id").alias("applicants"), F.count_if(started).alias("new_workers"))
    work = (shifts.groupBy("worker_id", week_start("check_in").alias("work_week"))
            .agg(F.sum("shift_seconds").alias("seconds")))
    worked = (cohort.where("worker_id is not null").select("worker_id", "market_id", "channel", "week")
              .join(work, "worker_id")
              .where(weeks_between("week", "work_week").between(0, weeks - 1))
              .groupBy("market_id", "channel")
              .agg(F.count(F.lit(1)).alias("active_weeks"), F.sum("seconds").alias("seconds")))
    sums = ["spend", "applicants", "new_workers", "active_weeks", "seconds"]
    parts = (paid.unionByName(people, allowMissingColumns=True).unionByName(worked, allowMissingColumns=True)
             .groupBy("market_id", "channel").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
    # Spend of no market (market 0) only enters the pooled rows.
    pooled = (parts.groupBy("channel").agg(*[F.sum(c).alias(c) for c in sums])
              .withColumn("market_id", F.lit(ALL_MARKETS)))
    rows = parts.where(F.col("market_id") != ALL_MARKETS).unionByName(pooled)
    return rows.select(
        F.col("market_id").cast("int"), "channel", F.col("spend").cast("decimal(28,2)"), "applicants",
        "new_workers", "active_weeks", (F.col("seconds") / 3600.0).alias("hours"),
        safe_div("spend", "applicants").alias("cost_per_applicant"),
        safe_div("spend", "new_workers").alias("cost_per_worker"),
        safe_div("spend", F.col("seconds") / 3600.0).alias("cost_per_hour"))


def channel_payback(spark: SparkSession, root: str, *, weeks: int = PAYBACK_WEEKS) -> DataFrame:
    """What each acquisition channel's applicants went on to work within 26 weeks, and what
    an applicant, a new worker and an hour cost (market 0: all markets)."""
    t = Tables(spark, root)
    return channel_payback_frame(t.spend, t.applicants, t.shifts, weeks)


# ---------------------------------------------------------------------------
# splitting a budget


def gain_steps(plans: DataFrame) -> DataFrame:
    """Steps by which each market best turns more ``spend`` into more ``hours``.

    Mixing two plans gives any point on the line between them, so a market's best hours
    are the upper hull of its plans and of spending nothing.  A plan is a corner of the
    hull if every line to it from a cheaper plan is steeper than every line from it to a
    dearer one.  Each returned row is one side of the hull: what it costs, and its ``rate``
    in hours for each unit of money, which falls from step to step.
    """
    best = plans.where("spend > 0").groupBy("market_id", "spend").agg(F.max("hours").alias("hours"))
    nothing = plans.select("market_id").distinct().select(
        "market_id", F.lit(0.0).alias("spend"), F.lit(0.0).alias("hours"))
    best = best.unionByName(nothing)
    points = F.collect_list(F.struct("spend", "hours")).over(Window.partitionBy("market_id"))
    spend, hours = F.col("spend"), F.col("hours")
    cheaper = F.transform(F.filter("points", lambda p: p.spend < spend),
                          lambda p: (hours - p.hours) / (spend - p.spend))
    dearer = F.transform(F.filter("points", lambda p: p.spend > spend),
                         lambda p: (p.hours - hours) / (p.spend - spend))
    corner = (spend == 0) | ((F.array_min(cheaper) > 0)
                             & (F.array_min(cheaper) > F.coalesce(F.array_max(dearer), F.lit(float("-inf")))))
    before = Window.partitionBy("market_id").orderBy("spend")
    sides = (best.withColumn("points", points).where(corner)
             .withColumns({"from": F.lag("spend").over(before), "had": F.lag("hours").over(before)})
             .where(F.col("from").isNotNull()))
    cost = spend - F.col("from")
    return sides.select("market_id", F.col("from"), cost.alias("cost"), ((hours - F.col("had")) / cost).alias("rate"))


def budget_allocation_frame(plans: DataFrame) -> DataFrame:
    """Each scenario's budget as planned and as split for the most hours, per market.

    Every budget buys the steps of all markets in the same order, the most hours for the
    money first, until it is spent; the last step may be bought in part.  Equal rates go to
    the smaller ``market_id`` first, and steps that add no hours are never bought.
    """
    budgets = (plans.groupBy("scenario").agg(F.sum("spend").alias("budget"))
               .agg(F.collect_list(F.struct("scenario", "budget")).alias("budgets")))
    # A few rows per market: the forecast holds about ten scenarios of each.
    queue = (Window.partitionBy(F.lit(1)).orderBy(F.desc("rate"), "market_id", "from")
             .rowsBetween(Window.unboundedPreceding, -1))
    steps = (gain_steps(plans).withColumn("earlier", F.coalesce(F.sum("cost").over(queue), F.lit(0.0))))
    bought = F.greatest(F.least(F.col("budget") - F.col("earlier"), F.col("cost")), F.lit(0.0))
    split = (with_scalars(steps, budgets).select("*", F.inline("budgets"))
             .groupBy("scenario", "market_id")
             .agg(F.sum(bought).alias("best_spend"), F.sum(bought * F.col("rate")).alias("best_hours")))
    pairs = (with_scalars(plans.select("market_id").distinct(), budgets)
             .select("market_id", F.inline("budgets")).drop("budget"))
    keys = ["scenario", "market_id"]
    return (pairs.join(plans.select(*keys, "spend", "hours"), keys, "left").join(split, keys, "left")
            .select(*keys, *[F.coalesce(c, F.lit(0.0)).alias(c)
                             for c in ["spend", "hours", "best_spend", "best_hours"]]))


def budget_allocation(spark: SparkSession, root: str, *, horizon: int = 2) -> DataFrame:
    """Split each forecast scenario's marketing budget over the markets so that it buys the
    most worker hours, beside the planned split."""
    rollup = scenario_rollup_frame(Tables(spark, root).forecast_cube, horizon)
    return budget_allocation_frame(rollup.where(F.col("market_id") != ALL_MARKETS))
