"""Market experiments: the market x week tracking panel, treatment lift against
control, and peer-market selection.

Markets are a small fixed dimension (one row per submarket), so they are
broadcast; every fact table is aggregated to market x week before any join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import clip_upper, round_half_away, safe_div, week_start
from onramp.operators.scalars import with_scalars
from onramp.plans.calendar import date_spine
from onramp.plans.funnel import to_date
from onramp.sources.sinks import materialize, publish_table, scratch_path
from onramp.sources.tables import Tables

PRE_WEEKS = 13
CAP_MINUTES = 120.0
LATE_MINUTES = 20.0


def _minutes(start: str, end: str) -> Column:
    """Elapsed minutes between two timestamps (fractional)."""
    return (F.unix_micros(F.col(end).cast("timestamp"))
            - F.unix_micros(F.col(start).cast("timestamp"))) / 60e6


def last_week_of(t: Tables) -> dt.date | None:
    """Monday of the last week with a shift, valid delivery, spend or application."""
    days = [t.shifts.agg(F.max("check_in").cast("date").alias("day")),
            t.deliveries.where("is_valid").agg(F.max("active_date").alias("day")),
            t.spend.agg(F.max("spend_date").alias("day")), t.applicants.agg(F.max("applied_date").alias("day"))]
    return reduce(DataFrame.unionByName, days).agg(week_start(F.max("day"))).first()[0]


def experiment_panel_frame(t: Tables, start: dt.date | None = None,
                           pre_weeks: int = PRE_WEEKS, end: dt.date | None = None) -> DataFrame:
    """Market x week rows from ``pre_weeks`` before ``start`` to the data's last week, or to the
    week of ``end``.  Only the days of those weeks are read from the large tables."""
    newest = last_week_of(t)
    last_week = newest or start or dt.date.today()
    start = start or last_week - dt.timedelta(weeks=12)
    if end is not None:
        last_week = min(last_week, end - dt.timedelta(days=end.weekday()))
    first_week = start - dt.timedelta(weeks=pre_weeks)
    until = last_week + dt.timedelta(weeks=1)

    def during(df: DataFrame, day: str, kind: str = "date") -> DataFrame:
        return df.where((F.col(day) >= F.lit(first_week).cast(kind)) & (F.col(day) < F.lit(until).cast(kind)))

    supply = (during(t.shifts, "check_in", "timestamp_ntz").groupBy("market_id", week_start("check_in").alias("week"))
              .agg((F.sum("shift_seconds") / 3600.0).alias("hours"),
                   F.countDistinct("worker_id").alias("wad")))
    valid = during(t.deliveries, "active_date").where(F.col("is_valid"))
    minutes = _minutes("created_at", "delivered_at")
    late = _minutes("quoted_at", "delivered_at") > LATE_MINUTES
    quality = (valid.groupBy("market_id", week_start("active_date").alias("week"))
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.avg(clip_upper(minutes, CAP_MINUTES)).alias("mean_minutes"),
                    F.avg(F.when(F.col("quoted_at").isNotNull()
                                 & F.col("delivered_at").isNotNull(), late.cast("double")))
                    .alias("late_share")))
    spend = (during(t.spend, "spend_date").groupBy("market_id", week_start("spend_date").alias("week"))
             .agg(F.sum("amount").cast("double").alias("spend")))
    converted = (F.col("first_job_date").isNotNull()
                 & (F.datediff("first_job_date", "applied_date").between(0, 7)))
    apps = (during(t.applicants, "applied_date").groupBy("market_id", week_start("applied_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.sum(converted.cast("long")).alias("converted_7d")))
    weeks = (t.markets.select("market_id", "arm", F.lit(start).alias("start"), F.lit(first_week).alias("first_week"),
                              F.lit(last_week).alias("last_week"))
             .where(F.lit(newest is not None) & (F.col("first_week") <= F.col("last_week"))))
    j = date_spine(weeks, "first_week", "last_week", "week").withColumnRenamed("period", "week")
    for facts in (supply, quality, spend, apps):
        j = j.join(facts, ["market_id", "week"], "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ["wad", "deliveries", "applicants",
                                                        "converted_7d"]}
    zero.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["hours", "spend"]})
    j = j.withColumns(zero)
    return j.select(
        "market_id", "week", "arm",
        F.when(F.col("week") < F.col("start"), "pre").otherwise("post").alias("period"),
        "hours", F.col("wad").cast("long"), F.col("deliveries").cast("long"),
        "mean_minutes", "late_share", "spend", F.col("applicants").cast("long"),
        F.col("converted_7d").cast("long"),
        safe_div("spend", "applicants").alias("cpa"),
        safe_div("spend", "converted_7d").alias("cpd"))


def experiment_market_panel(spark: SparkSession, root: str, *, start=None) -> DataFrame:
    """Market x week tracking panel from 13 weeks before the experiment start
    (default: 12 weeks before the data's last week) to the data's end."""
    return experiment_panel_frame(Tables(spark, root), to_date(start))


def market_week_supply(shifts: DataFrame, markets: DataFrame) -> DataFrame:
    return (shifts.groupBy("market_id", week_start("check_in").alias("week"))
            .agg((F.sum("pay_cents") / 100.0).alias("pay"),
                 F.sum("deliveries").cast("double").alias("deliveries"),
                 (F.sum("shift_seconds") / 3600.0).alias("hours"),
                 F.countDistinct("worker_id").cast("double").alias("wad"))
            .join(F.broadcast(markets.select("market_id", "arm")), "market_id"))


def _arm_lift(arm_weeks: DataFrame, control_weeks: DataFrame, scope: str) -> DataFrame:
    j = arm_weeks.join(control_weeks, "week", "left")
    scale = F.col("markets") / F.col("c_markets")
    rate = safe_div("pay", "deliveries")
    c_rate = safe_div("c_pay", "c_deliveries")
    j = j.withColumns({
        "pay_delta": F.col("deliveries") * (rate - c_rate),
        "hours_delta": F.col("hours") - F.col("c_hours") * scale,
        "wad_delta": F.col("wad") - F.col("c_wad") * scale,
    })
    return j.select("arm", "week", F.lit(scope).alias("scope"), "pay_delta", "hours_delta",
                    "wad_delta", safe_div("pay_delta", "hours_delta").alias("cost_per_hour"),
                    safe_div("pay_delta", "wad_delta").alias("cost_per_wad"))


def treatment_lift_frame(shifts: DataFrame, markets: DataFrame, control: str = "control",
                         exclude=("holdout",), keep: float = 0.8) -> DataFrame:
    # Market x week supply, written once: the arm sums, the control pay rate and
    # the market ranking all read it.
    mw = materialize(market_week_supply(shifts, markets).where(~F.col("arm").isin(list(exclude))),
                     "treatment_supply")
    n_markets = (markets.where(~F.col("arm").isin(list(exclude))).groupBy("arm")
                 .agg(F.count(F.lit(1)).cast("double").alias("arm_markets")))

    def by_arm(df: DataFrame, counts: DataFrame) -> DataFrame:
        return (df.groupBy("arm", "week")
                .agg(F.sum("pay").alias("pay"), F.sum("deliveries").alias("deliveries"),
                     F.sum("hours").alias("hours"), F.sum("wad").alias("wad"))
                .join(F.broadcast(counts), "arm")
                .withColumnRenamed("arm_markets", "markets"))

    arms = by_arm(mw, n_markets)
    ctrl = arms.where(F.col("arm") == control).select(
        "week", *[F.col(c).alias(f"c_{c}") for c in ("pay", "deliveries", "hours", "wad",
                                                      "markets")])
    treated = arms.where(F.col("arm") != control)
    overall = _arm_lift(treated, ctrl, "all")
    # Top share by market pay delta over the whole period, against control's
    # pooled pay rate; percent rank is taken over a market-level table.
    c_rate = (mw.where(F.col("arm") == control)
              .agg(safe_div(F.sum("pay"), F.sum("deliveries")).alias("c_rate")))
    per_market = (mw.where(F.col("arm") != control).groupBy("arm", "market_id")
                  .agg(F.sum("pay").alias("pay"), F.sum("deliveries").alias("deliveries"))
                  .transform(lambda d: with_scalars(d, c_rate))
                  .withColumn("delta", F.col("pay") - F.col("c_rate") * F.col("deliveries"))
                  .withColumn("pr", F.percent_rank().over(
                      Window.partitionBy("arm").orderBy(F.col("delta").desc()))))
    kept = per_market.where(F.col("pr") <= keep).select("arm", "market_id")
    kept_counts = kept.groupBy("arm").agg(F.count(F.lit(1)).cast("double").alias("arm_markets"))
    top = by_arm(mw.join(kept, ["arm", "market_id"]), kept_counts)
    return overall.unionByName(_arm_lift(top, ctrl, f"top{int(round(keep * 100))}"))


def treatment_lift(spark: SparkSession, root: str, *, control: str = "control",
                   keep: float = 0.8) -> DataFrame:
    """Per treatment arm and week: pay, hours and active-worker deltas against
    control with the cost of each increment, overall and for the top markets."""
    t = Tables(spark, root)
    return treatment_lift_frame(t.shifts, t.markets, control, keep=keep)


def peer_markets_frame(t: Tables, as_of: dt.date, target: int | None = None,
                       bands=(1, 1, 1), steps=(1000.0, 0.1, 5000.0)) -> DataFrame:
    monday = as_of - dt.timedelta(days=as_of.weekday())
    lo, hi = monday - dt.timedelta(days=7), monday
    lo_ts = F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz")
    hi_ts = F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz")
    dl = (t.deliveries.where(F.col("is_valid") & (F.col("active_date") >= F.lit(lo))
                             & (F.col("active_date") < F.lit(hi)))
          .groupBy("market_id").agg(F.count(F.lit(1)).alias("deliveries")))
    hrs = (t.shifts.where((F.col("check_in") >= lo_ts) & (F.col("check_in") < hi_ts))
           .groupBy("market_id").agg((F.sum("shift_seconds") / 3600.0).alias("hours")))
    bud = (t.spend.where((F.col("spend_date") >= F.lit(lo)) & (F.col("spend_date") < F.lit(hi)))
           .groupBy("market_id").agg(F.sum("amount").cast("double").alias("budget")))
    df = (t.markets.select("market_id").join(dl, "market_id", "left")
          .join(hrs, "market_id", "left").join(bud, "market_id", "left")
          .withColumns({"deliveries": F.coalesce("deliveries", F.lit(0)).cast("long"),
                        "hours": F.coalesce("hours", F.lit(0.0)),
                        "budget": F.coalesce("budget", F.lit(0.0))}))
    df = df.withColumn("deliveries_per_hour", safe_div("deliveries", "hours"))
    df = df.withColumns({
        "deliveries_bucket": round_half_away("deliveries", steps[0]).cast("long"),
        "dph_bucket": F.round(round_half_away("deliveries_per_hour", steps[1]), 6),
        "budget_bucket": round_half_away("budget", steps[2]),
    })
    if target is None:
        pick = df.orderBy(F.col("deliveries").desc(), F.col("market_id")).limit(1)
    else:
        pick = df.where(F.col("market_id") == target)
    tgt = pick.select(*[F.col(c).alias(f"t_{c}") for c in
                        ("deliveries_bucket", "dph_bucket", "budget_bucket")])

    def near(c: str, step: float, band: int) -> Column:
        return F.coalesce(F.abs(F.round((F.col(c) - F.col(f"t_{c}")) / step, 6)) <= band,
                          F.lit(False))

    peer = (near("deliveries_bucket", steps[0], bands[0]) & near("dph_bucket", steps[1], bands[1])
            & near("budget_bucket", steps[2], bands[2]))
    return with_scalars(df, tgt).select(
        "market_id", "deliveries", "hours", "deliveries_per_hour", "budget",
        "deliveries_bucket", "dph_bucket", "budget_bucket", peer.alias("is_peer"))


def peer_markets(spark: SparkSession, root: str, *, as_of=None, target: int | None = None
                 ) -> DataFrame:
    """Markets comparable to a target (default: last week's busiest market) by
    last week's delivery volume, deliveries per hour and budget buckets."""
    t = Tables(spark, root)
    if as_of is None:
        latest = t.deliveries.agg(F.max("active_date")).first()[0]
        as_of = latest + dt.timedelta(days=1)
    return peer_markets_frame(t, to_date(as_of), target)


# ---------------------------------------------------------------------------
# effects of the arms

EFFECT_METRICS = ["hours", "wad", "deliveries", "mean_minutes", "late_share", "spend", "applicants",
                  "converted_7d", "cpa", "cpd"]
EXPERIMENT_START = dt.date(2024, 12, 30)
EXPERIMENT_END = dt.date(2025, 3, 31)
# Two-sided 95 % bounds, and the effect found with 80 % power, in standard errors.
BOUND_ERRORS = 1.959964
DETECTABLE_ERRORS = 2.801585


def arm_effects_frame(panel: DataFrame, control: str = "control", ignored=("holdout",)) -> DataFrame:
    """Difference in differences of each metric between an arm's markets and control markets.

    A market's change is its mean after the start less its mean before; markets without a
    value in both periods are left out, and all others weigh the same.
    """
    long = panel.select("market_id", "arm", "period", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in EFFECT_METRICS])))
    per_market = (long.groupBy("arm", "market_id", "metric")
                  .agg(F.avg(F.when(F.col("period") == "pre", F.col("value"))).alias("before"),
                       F.avg(F.when(F.col("period") == "post", F.col("value"))).alias("after"))
                  .withColumn("change", F.col("after") - F.col("before")))
    arms = per_market.groupBy("arm", "metric").agg(
        F.count("change").alias("markets"), F.avg("change").alias("mean"), F.var_samp("change").alias("var"),
        F.avg(F.when(F.col("change").isNotNull(), F.col("before"))).alias("before"))
    base = arms.where(F.col("arm") == control).select(
        "metric", F.col("markets").alias("control_markets"), F.col("mean").alias("control_mean"),
        F.col("var").alias("control_var"))
    effect, se = F.col("effect"), F.col("se")
    return (arms.where(~F.col("arm").isin(control, *ignored)).join(base, "metric", "left")
            .withColumn("control_markets", F.coalesce("control_markets", F.lit(0).cast("long")))
            .withColumns({"effect": F.col("mean") - F.col("control_mean"),
                          "se": F.sqrt(safe_div("var", "markets") + safe_div("control_var", "control_markets"))})
            .select("arm", "metric", "markets", "control_markets", "effect", "se",
                    (effect - BOUND_ERRORS * se).alias("ci_low"), (effect + BOUND_ERRORS * se).alias("ci_high"),
                    (DETECTABLE_ERRORS * se).alias("detectable"), safe_div("effect", "before").alias("relative")))


def experiment_effects(spark: SparkSession, root: str, *, start=EXPERIMENT_START, end=EXPERIMENT_END,
                       out: str | None = None) -> DataFrame:
    """How far each treatment arm moved supply, delivery quality and acquisition cost against
    control, with errors and the smallest effect the experiment could have found.

    The market and week panel behind it, up to the week of ``end``, replaces the table at
    ``out`` (default: a new folder under the shared checkpoint folder).
    """
    panel = experiment_panel_frame(Tables(spark, root), to_date(start), end=to_date(end))
    return arm_effects_frame(publish_table(panel, out or scratch_path(spark, "experiment_panel")))
