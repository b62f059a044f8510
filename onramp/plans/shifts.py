"""Shift analyses: new versus tenured outcomes, wait for the first offer, the
per-shift outcome funnel and segment summaries with materiality checks.

Child tables (assignments, deliveries) are always reduced to shift grain
before they meet ``shifts``, so every join is one-to-one on ``shift_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import minutes_crossed, month_start, quarter_start, safe_div, week_start
from onramp.operators.distinct import count_ids, id_bitmaps, merge_bitmaps
from onramp.operators.joins import left_join_nullable
from onramp.plans.funnel import to_date
from onramp.sources.tables import Tables

WAIT_BUCKETS = [(5, "le5"), (15, "le15"), (30, "le30")]


def default_shift_as_of(shifts: DataFrame) -> dt.date:
    """Day after the latest check-in: the run date for trailing shift windows."""
    latest = shifts.agg(F.max("check_in")).first()[0]
    return (latest.date() if latest else dt.date.today()) + dt.timedelta(days=1)


def segment_of_shift() -> F.Column:
    return F.when(F.col("is_first"), F.lit("first")).otherwise(F.lit("other"))


# ---------------------------------------------------------------------------


def new_worker_shift_outcomes_frame(shifts: DataFrame, applicants: DataFrame) -> DataFrame:
    applied = (applicants.where(F.col("worker_id").isNotNull())
               .select("worker_id", week_start("applied_date").alias("week"))
               .distinct().withColumn("is_new", F.lit(True)))
    s = (shifts.select("worker_id", week_start("check_in").alias("week"),
                       "assigns", "accepts", "deliveries")
         .join(applied, ["worker_id", "week"], "left")
         .withColumn("segment", F.when(F.col("is_new"), "new").otherwise("tenured")))
    per_worker = (s.groupBy("week", "segment", "worker_id")
                  .agg(F.count(F.lit(1)).alias("shifts"),
                       F.avg("assigns").alias("assigns"), F.avg("accepts").alias("accepts"),
                       F.avg("deliveries").alias("deliveries"),
                       F.avg((F.col("deliveries") > 0).cast("double")).alias("completed")))
    return (per_worker.groupBy("week", "segment")
            .agg(F.count(F.lit(1)).alias("workers"),
                 F.avg("shifts").alias("shifts_per_worker"),
                 F.avg("assigns").alias("assigns_per_shift"),
                 F.avg("accepts").alias("accepts_per_shift"),
                 F.avg("deliveries").alias("deliveries_per_shift"),
                 F.avg("completed").alias("completed_share")))


def new_worker_shift_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per week: shift outcomes of workers who applied that week against tenured
    workers, averaged per worker first and then across workers."""
    t = Tables(spark, root)
    return new_worker_shift_outcomes_frame(t.shifts, t.applicants)


def shift_waits(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per shift: minutes from check-in to the first offer (NULL without one) and bucket."""
    first = assignments.groupBy("shift_id").agg(F.min("created_at").alias("first_offer"))
    s = shifts.select("shift_id", "worker_id", "check_in", "is_first", "assigns", "accepts",
                      "deliveries").join(first, "shift_id", "left")
    wait = minutes_crossed(F.col("check_in"), F.col("first_offer"))
    bucket = F.when(F.col("first_offer").isNull(), F.lit("none"))
    for limit, name in WAIT_BUCKETS:
        bucket = bucket.when(F.col("wait") <= limit, F.lit(name))
    return (s.withColumn("wait", wait)
            .withColumn("bucket", bucket.otherwise(F.lit("gt30")))
            .withColumn("segment", segment_of_shift()))


def wait_statistics(has_offer: F.Column, wait: F.Column, quantiles: list[float]) -> list:
    """Aggregates: mean and interpolated percentiles of whole-minute waits.

    ``percentile`` keeps one counter per distinct value (and skips NULLs);
    waits are whole minutes, so its state stays small however many shifts a
    segment holds.
    """
    w = F.when(has_offer, wait.cast("double"))
    return [F.avg(w).alias("mean_wait"),
            F.percentile(w, F.array(*[F.lit(q) for q in quantiles])).alias("_p")]


def time_to_first_assignment_frame(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    waits = shift_waits(shifts, assignments)
    counts = waits.groupBy("segment", "bucket").agg(F.count(F.lit(1)).alias("shifts"))
    stats = waits.groupBy("segment").agg(
        *wait_statistics(F.col("first_offer").isNotNull(), F.col("wait"), [0.5, 0.75, 0.9]))
    per_segment = Window.partitionBy("segment")
    j = counts.join(stats, "segment", "left")
    return j.select("segment", "bucket", "shifts",
                    safe_div(F.col("shifts"), F.sum("shifts").over(per_segment)).alias("share"),
                    "mean_wait", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p75"),
                    F.col("_p")[2].alias("p90"))


def time_to_first_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from check-in to the first offer: bucket counts and wait
    statistics for first shifts and other shifts."""
    t = Tables(spark, root)
    return time_to_first_assignment_frame(t.shifts, t.assignments)


def shift_outcome_funnel_frame(shifts: DataFrame, assignments: DataFrame,
                               deliveries: DataFrame, stores: DataFrame) -> DataFrame:
    # Distinct offer rows per shift, in the only shuffle that takes whole offers.
    # Sorting finds the copies with less memory than a hash table of all offers.
    copies = Window.partitionBy(*assignments.columns).orderBy("shift_id")
    offers = (assignments.repartition("shift_id")
              .withColumn("copy", F.row_number().over(copies)).where("copy = 1")
              .groupBy("shift_id")
              .agg(F.count(F.lit(1)).alias("offers"),
                   F.count("accepted_at").alias("accepted"),
                   F.array_sort(F.collect_set(
                       F.when(F.col("unassigned_at").isNotNull(),
                              F.lower(F.trim(F.col("reason")))))).alias("reasons")))
    # Accepted offers look up their completed delivery with nothing but the two ids;
    # offers without a delivery id have a NULL key.
    valid = (deliveries.where(F.col("delivered_at").isNotNull() & F.col("is_valid"))
             .select("delivery_id", "store_id", "subtotal_cents", "is_valid"))
    taken = assignments.where(F.col("accepted_at").isNotNull()).select("shift_id", "delivery_id")
    found = (left_join_nullable(taken, valid, "delivery_id", "shift_id").where("is_valid")
             .join(stores.select("store_id", "name", "is_test"), "store_id", "left"))
    # The set of distinct completed deliveries (a handful per shift), from which
    # count, value and stores follow; a delivery id counts once.
    done = (found.groupBy("shift_id")
            .agg(F.array_sort(F.collect_set(
                F.struct("delivery_id", "subtotal_cents", "name", "is_test"))).alias("rows"))
            .select("shift_id", F.filter("rows", lambda d, i: (i == 0) | (
                d.getField("delivery_id") != F.get("rows", i - 1).getField("delivery_id"))).alias("done")))
    shown = F.filter("done", lambda d: ~F.coalesce(d.getField("is_test"), F.lit(False))
                     & d.getField("name").isNotNull())
    done = done.select(
        "shift_id", F.size("done").alias("completed"),
        (F.aggregate("done", F.lit(0).cast("long"),
                     lambda acc, d: acc + d.getField("subtotal_cents"))
         / 100.0).alias("order_value"),
        F.array_sort(F.array_distinct(F.transform(shown, lambda d: d.getField("name"))))
        .alias("stores"))
    s = (shifts.select("shift_id", "worker_id", "pay_cents", "shift_seconds")
         .join(offers, "shift_id", "left").join(done, "shift_id", "left"))
    empty = F.array().cast("array<string>")
    s = s.withColumns({
        "offers": F.coalesce("offers", F.lit(0)).cast("long"),
        "accepted": F.coalesce("accepted", F.lit(0)).cast("long"),
        "completed": F.coalesce("completed", F.lit(0)).cast("long"),
    })
    stage = (F.when(F.col("offers") == 0, "no_assignment")
              .when(F.col("accepted") == 0, "no_acceptance")
              .when(F.col("completed") == 0, "no_completion").otherwise("completed"))
    hourly = F.when(F.col("shift_seconds") != 0,
                    safe_div(F.col("pay_cents") / 100.0, F.col("shift_seconds") / 3600.0))
    return s.select("shift_id", "worker_id", "offers", "accepted", "completed",
                    stage.alias("stage"), F.coalesce("reasons", empty).alias("reasons"),
                    F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
                    F.coalesce("stores", empty).alias("stores"), hourly.alias("hourly_pay"))


def shift_outcome_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per shift: the first stage it failed (no assignment, no acceptance, no
    completion) with unassignment reasons, order value, stores and hourly pay."""
    t = Tables(spark, root)
    return shift_outcome_funnel_frame(t.shifts, t.assignments, t.deliveries, t.stores)


def trailing_weeks(c: str, as_of: dt.date, n: int) -> F.Column:
    """``c`` within the ``n`` complete Monday weeks before ``as_of`` (half-open)."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    lo = dt.datetime.combine(monday - dt.timedelta(days=7 * n), dt.time())
    hi = dt.datetime.combine(monday, dt.time())
    return (F.col(c) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(c) < F.lit(hi).cast("timestamp_ntz"))


def segment_summary_frame(shifts: DataFrame, assignments: DataFrame, as_of: dt.date,
                          weeks: int = 4) -> DataFrame:
    recent = shifts.where(trailing_weeks("check_in", as_of, weeks))
    offers = assignments.join(recent.select("shift_id"), "shift_id", "left_semi")
    waits = shift_waits(recent, offers)
    agg = (waits.groupBy("segment")
           .agg(F.count(F.lit(1)).alias("shifts"),
                F.countDistinct("worker_id").alias("workers"),
                F.avg((F.col("assigns") > 0).cast("double")).alias("assigned_share"),
                F.avg((F.col("accepts") > 0).cast("double")).alias("accepted_share"),
                F.avg((F.col("deliveries") > 0).cast("double")).alias("completed_share"),
                *wait_statistics(F.col("first_offer").isNotNull(), F.col("wait"), [0.5, 0.9])))
    return agg.select(
        "segment", "shifts", "workers", "assigned_share", "accepted_share", "completed_share",
        "mean_wait", F.col("_p")[0].alias("median_wait"), F.col("_p")[1].alias("p90_wait"))


def segment_shift_summary(spark: SparkSession, root: str, *, as_of=None,
                          weeks: int = 4) -> DataFrame:
    """First shifts against other shifts over the trailing complete weeks:
    shares assigned, accepted, completed and wait statistics."""
    t = Tables(spark, root)
    as_of = to_date(as_of) or default_shift_as_of(t.shifts)
    return segment_summary_frame(t.shifts, t.assignments, as_of, weeks)


SUMMARY_METRICS = ["assigned_share", "accepted_share", "completed_share", "mean_wait",
                   "median_wait", "p90_wait"]


def segment_comparison_frame(summary: DataFrame, base: str = "other", tolerance: float = 10.0,
                             point_tolerance: float = 5.0) -> DataFrame:
    long = summary.unpivot("segment", SUMMARY_METRICS, "metric", "value")
    base_rows = long.where(F.col("segment") == base).select(
        "metric", F.col("value").alias("base_value"))
    is_share = F.col("metric").endswith("_share")
    df = long.where(F.col("segment") != base).join(base_rows, "metric", "left")
    df = df.withColumns({
        "diff": F.col("value") - F.col("base_value"),
    }).withColumns({
        "points": F.when(is_share, F.col("diff") * 100.0),
        "pct": safe_div("diff", "base_value") * 100.0,
    })
    material = (F.coalesce(F.abs(F.col("pct")) >= tolerance, F.lit(False))
                | (is_share & F.coalesce(F.abs(F.col("points")) >= point_tolerance, F.lit(False))))
    return df.select("segment", "metric", "value", "base_value", "diff", "points", "pct",
                     material.alias("material"))


def segment_comparison(spark: SparkSession, root: str, *, as_of=None, base: str = "other",
                       tolerance: float = 10.0) -> DataFrame:
    """Gap of each segment summary metric from the base segment, in absolute
    terms, points and percent, with a materiality flag (no significance test)."""
    return segment_comparison_frame(segment_shift_summary(spark, root, as_of=as_of), base,
                                    tolerance)


# ---------------------------------------------------------------------------
# distinct workers per period and area


def worker_rollup_frame(shifts: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct workers and shifts per week, month and quarter in each market, state,
    country and overall, from one aggregate of the shifts.

    A stretch of days with the same week and month is the finest period, so each shift
    enters one set of workers; all other counts are unions of those sets.
    """
    finest = id_bitmaps(shifts, ["market_id", week_start("check_in").alias("week"),
                                 month_start("check_in").alias("month")], "worker_id")
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period")) for grain, start in [
        ("week", F.col("week")), ("month", F.col("month")), ("quarter", quarter_start("month"))]])
    per_market = merge_bitmaps(finest.select("market_id", "id_range", "ids", "rows", F.inline(periods)),
                               ["market_id", "grain", "period"])
    areas = markets.select("market_id", F.substring_index("name", ", ", -1).alias("state"),
                           F.col("country_id").cast("string").alias("country"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in [
        ("market", F.col("market_id").cast("string")), ("state", F.col("state")),
        ("country", F.col("country")), ("all", F.lit("all"))]])
    placed = (per_market.join(areas, "market_id", "left")
              .select("grain", "period", "id_range", "ids", "rows", F.inline(levels))
              .where("area is not null"))
    group = ["grain", "period", "level", "area"]
    return count_ids(merge_bitmaps(placed, group), group).select(
        *group, F.col("ids").alias("workers"), F.col("rows").alias("shifts"))


def active_worker_rollup(spark: SparkSession, root: str) -> DataFrame:
    """How many different people worked, and how many shifts, per week, month and quarter
    in each market, state, country and overall."""
    t = Tables(spark, root)
    return worker_rollup_frame(t.shifts, t.markets)
