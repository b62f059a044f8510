"""Cohorts and costs: acquisition cost, landing and retention curves, engagement,
horizon outcomes, quarterly history, forecast roll-ups, marginal costs,
projections, market blends and unit conversions.

Curves are small tables keyed by ``(market_id, horizon)``: however many
applicants or deliveries there are, a curve has at most 53 points per market.
All fact work happens in the aggregates that build the curves; projections and
blends then only join curves to plans by market.  Market 0 is the pooled
"all markets" series; because each applicant (and each first delivery) belongs
to exactly one market, pooled counts are sums of per-market counts, computed
after the per-market aggregate rather than by re-reading the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import safe_div, week_start, weeks_between
from onramp.operators.distinct import count_ids, id_bitmaps, merge_bitmaps
from onramp.operators.relational import weighted_mean, with_total
from onramp.operators.scalars import with_scalars
from onramp.plans.calendar import date_spine
from onramp.plans.funnel import to_date
from onramp.sources.sinks import materialize
from onramp.sources.tables import Tables

# Acquisition channels whose spend counts as paid acquisition.
PAID_CHANNELS = ["paid search", "paid social", "display", "affiliate", "job boards"]
INCREMENTALITY = 0.7
MAX_H = 52
HOURS_PER_WAD = 13.0
HOURS_UNDERSTATED = 1.2
LIFETIME_HOURS = 170.0
FLAT_CONVERSION = 0.28
ALL_MARKETS = 0


def _with_pooled(df: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Append market 0 rows whose ``sums`` add up every market's rows per ``keys``."""
    return with_total(df, "market_id", ALL_MARKETS, sums)


# ---------------------------------------------------------------------------
# acquisition cost


def acquisition_cost_frame(spend: DataFrame, applicants: DataFrame,
                           factor: float = INCREMENTALITY) -> DataFrame:
    weekly = (applicants.groupBy("market_id", week_start("applied_date").alias("week"))
              .agg(F.count(F.lit(1)).alias("applicants")))
    return cost_of_weeks_frame(spend, weekly, factor)


def cost_of_weeks_frame(spend: DataFrame, weekly: DataFrame, factor: float = INCREMENTALITY) -> DataFrame:
    """Acquisition cost from applicants already counted per market and week."""
    channel = F.lower(F.trim(F.col("channel")))
    paid = channel.isin(PAID_CHANNELS)
    s = (spend.groupBy("market_id", week_start("spend_date").alias("week"))
         .agg(F.sum(F.when(paid, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)")))
              .alias("paid_spend"),
              F.sum(F.when(~paid, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)")))
              .alias("other_spend")))
    per_market = s.join(weekly, ["market_id", "week"], "full")
    # Unattributed spend (market 0) only enters the pooled row.
    pooled = (per_market.groupBy("week")
              .agg(F.sum("paid_spend").alias("paid_spend"), F.sum("other_spend").alias("other_spend"),
                   F.sum("applicants").alias("applicants"))
              .withColumn("market_id", F.lit(ALL_MARKETS)))
    both = per_market.where(F.col("market_id") != ALL_MARKETS).unionByName(pooled)
    dec = "decimal(28,2)"
    both = both.select(
        F.col("market_id").cast("int").alias("market_id"), "week",
        F.coalesce(F.col("paid_spend"), F.lit(0)).cast(dec).alias("paid_spend"),
        F.coalesce(F.col("other_spend"), F.lit(0)).cast(dec).alias("other_spend"),
        F.coalesce(F.col("applicants"), F.lit(0)).cast("long").alias("applicants"))
    both = both.withColumn("incremental_applicants", F.col("applicants") * F.lit(factor))
    return both.withColumn("cpa", safe_div("paid_spend", "incremental_applicants"))


def acquisition_cost_weekly(spark: SparkSession, root: str, *,
                            factor: float = INCREMENTALITY) -> DataFrame:
    """Weekly paid and other spend over distinct applicants per market, with an
    incrementality factor on applicants; market 0 pools all markets."""
    t = Tables(spark, root)
    return acquisition_cost_frame(t.spend, t.applicants, factor)


def channel_cpa_frame(spend: DataFrame, applicants: DataFrame) -> DataFrame:
    channel = F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")).alias("channel")
    keys = ["week", "market_id", "channel"]
    s = (spend.groupBy(week_start("spend_date").alias("week"), "market_id", channel)
         .agg(F.sum("amount").alias("spend")))
    a = (applicants.groupBy(week_start("applied_date").alias("week"), "market_id", channel)
         .agg(F.count_distinct("applicant_id").alias("applicants")))
    return (s.join(a, keys, "full")
            .select("week", F.col("market_id").cast("int"), "channel",
                    F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
                    F.coalesce("applicants", F.lit(0)).alias("applicants"))
            .withColumn("cpa", safe_div(F.col("spend").cast("double"), "applicants")))


def channel_cpa(spark: SparkSession, root: str) -> DataFrame:
    """Weekly spend, applicants and cost per applicant of each acquisition channel
    in each market; spend that belongs to no market stays under market 0."""
    t = Tables(spark, root)
    return channel_cpa_frame(t.spend, t.applicants)


# ---------------------------------------------------------------------------
# landing and retention curves


def cohort_landings(applicants: DataFrame, max_h: int = MAX_H) -> DataFrame:
    """Applicants per (market_id, weekly cohort, h), h the weeks from the cohort to
    the first-job week, NULL when they did not land within 0..max_h.

    The single aggregate of the applicants behind landing curves and default
    plans: cohort sizes are its sums over h, so nothing else reads the table.
    """
    cohort = week_start("applied_date")
    h = weeks_between(cohort, week_start("first_job_date"))
    return (applicants.groupBy("market_id", cohort.alias("cohort"),
                               F.when(h.between(0, max_h), h).alias("h"))
            .agg(F.count(F.lit(1)).alias("n")))


def landing_rates(applicants: DataFrame, max_h: int = MAX_H) -> DataFrame:
    """Per (market_id, cohort, h): landed applicants over cohort size, market 0 included."""
    return rates_of_landings(cohort_landings(applicants, max_h))


def rates_of_landings(landings: DataFrame) -> DataFrame:
    """:func:`landing_rates` from the counts of :func:`cohort_landings`."""
    g = _with_pooled(landings, ["cohort", "h"], ["n"])
    size = F.sum("n").over(Window.partitionBy("market_id", "cohort"))
    return (g.withColumn("size", size).where(F.col("h").isNotNull())
            .select("market_id", "cohort", "h", F.col("n").alias("landed"), "size",
                    safe_div(F.col("n"), F.col("size")).alias("rate")))


def curve_from_rates(rates: DataFrame, h: str, value: str) -> DataFrame:
    """Unweighted mean over cohorts having a row at each horizon."""
    return (rates.groupBy("market_id", h)
            .agg(F.avg("rate").alias(value), F.count(F.lit(1)).alias("cohorts")))


def weekly_of_landings(landings: DataFrame) -> DataFrame:
    """Applicants per market and week, added up from the counts of :func:`cohort_landings`."""
    return (landings.groupBy("market_id", F.col("cohort").alias("week")).agg(F.sum("n").alias("applicants")))


def landing_curve_frame(applicants: DataFrame, max_h: int = MAX_H) -> DataFrame:
    return curve_of_landings(cohort_landings(applicants, max_h))


def curve_of_landings(landings: DataFrame) -> DataFrame:
    """The landing curve from the counts of :func:`cohort_landings`."""
    return curve_from_rates(rates_of_landings(landings), "h", "landing").select(
        F.col("market_id").cast("int"), F.col("h").cast("int"), "landing", "cohorts")


def landing_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of each weekly applicant cohort making a first delivery h weeks
    later, averaged over cohorts per market (market 0 pools all)."""
    return landing_curve_frame(Tables(spark, root).applicants)


def spliced_landing_frame(applicants: DataFrame, as_of: dt.date, recent_weeks: int = 26,
                          mature=(53, 104), split_h: int = 12) -> DataFrame:
    monday = as_of - dt.timedelta(days=as_of.weekday())
    recent_lo = monday - dt.timedelta(weeks=recent_weeks)
    mature_lo = monday - dt.timedelta(weeks=mature[1])
    mature_hi = monday - dt.timedelta(weeks=mature[0])
    r = landing_rates(applicants)
    cohort = F.col("cohort")
    recent = ((F.col("h") <= split_h) & (cohort >= F.lit(recent_lo)) & (cohort < F.lit(monday)))
    old = ((F.col("h") > split_h) & (cohort >= F.lit(mature_lo)) & (cohort <= F.lit(mature_hi)))
    r = r.where(recent | old).withColumn(
        "source", F.when(F.col("h") <= split_h, "recent").otherwise("mature"))
    return (r.groupBy("market_id", "h", "source")
            .agg(F.avg("rate").alias("landing"), F.count(F.lit(1)).alias("cohorts"))
            .select(F.col("market_id").cast("int"), F.col("h").cast("int"), "source", "landing",
                    "cohorts"))


def spliced_landing_curve(spark: SparkSession, root: str, *, as_of=None) -> DataFrame:
    """Landing curve with weeks 0-12 from the last 26 weeks' cohorts and weeks
    13-52 from cohorts 53 to 104 weeks old."""
    t = Tables(spark, root)
    if as_of is None:
        as_of = t.applicants.agg(F.max("applied_date")).first()[0] + dt.timedelta(days=1)
    return spliced_landing_frame(t.applicants, to_date(as_of))


def worker_weeks(deliveries: DataFrame) -> DataFrame:
    """Distinct (worker_id, week) with a valid delivery, each with the worker's
    cohort (week of the first valid delivery) and that delivery's market
    (smallest on ties).

    One aggregate of the deliveries to (worker, week) grain, then a window over
    each worker's weeks (a few dozen rows per worker) finds the first one, so
    the deliveries are read once for both the active weeks and the cohorts.
    """
    weeks = (deliveries.where(F.col("is_valid"))
             .groupBy("worker_id", week_start("active_date").alias("week"))
             .agg(F.min(F.struct("active_date", "market_id")).alias("first")))
    f = F.min("first").over(Window.partitionBy("worker_id"))
    return weeks.select("worker_id", "week", week_start(f.getField("active_date")).alias("cohort"),
                        f.getField("market_id").alias("market_id"))


def active_weeks(deliveries: DataFrame) -> DataFrame:
    """Distinct (worker_id, week) with a valid delivery."""
    return (deliveries.where(F.col("is_valid"))
            .select("worker_id", week_start("active_date").alias("week")).distinct())


def retention_rates(deliveries: DataFrame, max_t: int = MAX_H) -> DataFrame:
    return rates_of_weeks(worker_weeks(deliveries), max_t)


def rates_of_weeks(weeks: DataFrame, max_t: int = MAX_H) -> DataFrame:
    """:func:`retention_rates` from the active weeks of :func:`worker_weeks`."""
    act = (weeks
           .withColumn("t", weeks_between(F.col("cohort"), F.col("week")))
           .where(F.col("t").between(0, max_t))
           .groupBy("market_id", "cohort", "t").agg(F.count(F.lit(1)).alias("active")))
    act = _with_pooled(act, ["cohort", "t"], ["active"])
    base = act.where(F.col("t") == 0).select("market_id", "cohort", F.col("active").alias("base"))
    return act.join(base, ["market_id", "cohort"]).withColumn("rate", safe_div("active", "base"))


def retention_curve_frame(deliveries: DataFrame, max_t: int = MAX_H) -> DataFrame:
    return curve_from_rates(retention_rates(deliveries, max_t), "t", "retention").select(
        F.col("market_id").cast("int"), F.col("t").cast("int"), "retention", "cohorts")


def shift_activity(shifts: DataFrame) -> DataFrame:
    """Shifts in the shape of delivery activity (worker_id, active_date, market_id,
    is_valid), so retention can be measured on shifts worked instead."""
    return shifts.select("worker_id", F.col("check_in").cast("date").alias("active_date"),
                         "market_id", F.lit(True).alias("is_valid"))


def retention_curve(spark: SparkSession, root: str, *, source: str = "deliveries"
                    ) -> DataFrame:
    """Share of each first-activity weekly cohort still active t weeks later,
    averaged over cohorts per market (market 0 pools all); activity is a valid
    delivery, or with ``source="shifts"`` a shift checked into."""
    t = Tables(spark, root)
    activity = {"deliveries": lambda: t.deliveries, "shifts": lambda: shift_activity(t.shifts)}
    return retention_curve_frame(activity[source]())


def engagement_frame(shifts: DataFrame, weeks: int = MAX_H) -> DataFrame:
    """Hours per week of tenure, from one read of the shifts.

    Weeks without a shift enter as a count of idle workers, not as rows.
    """
    worked = materialize(shifts.groupBy("worker_id", week_start("check_in").alias("week"))
                         .agg(F.sum("shift_seconds").alias("seconds"),
                              F.min("check_in").alias("first_in"),
                              F.max("check_in").alias("last_in")), "worker_weeks")
    joined = F.min("first_in").over(Window.partitionBy("worker_id"))
    tenure = (with_scalars(worked.withColumn("joined", joined),
                           worked.agg(F.max("last_in").alias("data_end")))
              .where(F.col("joined") <= F.col("data_end") - F.expr(f"INTERVAL {weeks * 7} DAYS"))
              .withColumn("w", weeks_between(week_start("joined"), F.col("week")).cast("int"))
              .where(F.col("w").between(0, weeks)))
    # Shifts without a worker id count as one worker without hours.
    known = F.when(F.col("worker_id").isNotNull(), F.col("seconds") / 3600.0)
    spread = materialize(tenure.groupBy("w", F.coalesce(known, F.lit(0.0)).alias("hours"))
                         .agg(F.count(F.lit(1)).alias("workers")), "weekly_hours")
    # Every eligible worker has a shift in week 0.
    everyone = spread.where(F.col("w") == 0).agg(F.sum("workers").alias("everyone"))
    idle = (with_scalars(shifts.sparkSession.range(weeks + 1).select(F.col("id").cast("int").alias("w"))
                         .join(spread.groupBy("w").agg(F.sum("workers").alias("seen")), "w", "left"),
                         everyone)
            .select("w", F.lit(0.0).alias("hours"),
                    (F.col("everyone") - F.coalesce("seen", F.lit(0))).alias("workers"))
            .where(F.col("workers") > 0))
    per_week = Window.partitionBy("w")
    ranked = spread.unionByName(idle).withColumns({
        "upto": F.sum("workers").over(per_week.orderBy("hours")),
        "all": F.sum("workers").over(per_week)})

    def percentile(share: float):
        return F.min(F.when(F.col("upto") >= share * F.col("all"), F.col("hours")))

    agg = (ranked.groupBy("w")
           .agg(F.sum("workers").alias("workers"),
                F.sum(F.col("hours") * F.col("workers")).alias("_total"),
                F.sum(F.when(F.col("hours") > 0, F.col("workers")).otherwise(0)).alias("_active"),
                percentile(0.25).alias("p25"), percentile(0.5).alias("p50"),
                percentile(0.75).alias("p75")))
    # 53 result rows: the whole-curve windows below are over weeks, not workers.
    curve = Window.partitionBy(F.lit(1))
    agg = agg.withColumn("cum_hours", F.sum("_total").over(curve.orderBy("w")) / F.col("workers"))
    final = F.max(F.when(F.col("w") == weeks, F.col("cum_hours"))).over(curve)
    return agg.select(
        "w", "workers", (F.col("_active") / F.col("workers")).alias("retained"), "cum_hours",
        safe_div(F.col("cum_hours"), final).alias("share_of_total"), "p25", "p50", "p75",
        safe_div("_total", "_active").alias("hours_per_active"))


def engagement_curve(spark: SparkSession, root: str, *, weeks: int = MAX_H) -> DataFrame:
    """Tenure-week curve of worker hours over a zero-filled grid, for workers
    whose first shift is at least a year before the data's last check-in."""
    return engagement_frame(Tables(spark, root).shifts, weeks)


# ---------------------------------------------------------------------------
# horizon outcomes and quarterly history


def horizon_outcomes_frame(t: Tables, horizons=(26, 52)) -> DataFrame:
    last = t.deliveries.agg(F.max("active_date").alias("last_day"))
    mature = F.col("cohort") <= F.date_sub(F.col("last_day"), 7 * max(horizons))
    sp = (t.spend.groupBy("market_id", week_start("spend_date").alias("cohort"))
          .agg(F.sum("amount").cast("double").alias("spend")))
    a = t.applicants.select("applicant_id", "worker_id", "market_id", "first_job_date",
                            week_start("applied_date").alias("cohort"))
    gap = F.datediff(F.col("first_job_date"), F.col("cohort"))
    apps = (a.groupBy("market_id", "cohort")
            .agg(F.count(F.lit(1)).alias("applicants"),
                 *[F.sum(F.coalesce(gap.between(0, 7 * h - 1), F.lit(False)).cast("long"))
                   .alias(f"new_{h}") for h in horizons]))
    k = weeks_between(F.col("cohort"), F.col("week"))
    workers = a.where(F.col("worker_id").isNotNull()).select("worker_id", "market_id", "cohort")
    wad = (active_weeks(t.deliveries).join(workers, "worker_id")
           .withColumn("k", k)
           .groupBy("market_id", "cohort")
           .agg(*[F.sum(F.col("k").between(0, h - 1).cast("long")).alias(f"wad_{h}")
                  for h in horizons]))
    j = with_scalars(apps.join(sp, ["market_id", "cohort"], "full")
                     .join(wad, ["market_id", "cohort"], "left"), last).where(mature)
    cols = ["spend", "applicants"] + [f"new_{h}" for h in horizons] + [f"wad_{h}" for h in horizons]
    return j.select("market_id", "cohort",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double" if c == "spend" else "long")
                      .alias(c) for c in cols])


def horizon_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly cohort and market: spend, applicants, conversions and active
    worker-weeks within 26 and 52 weeks, for mature cohorts only."""
    return horizon_outcomes_frame(Tables(spark, root))


def quarterly_history_frame(t: Tables) -> DataFrame:
    both = F.array(F.col("market_id"), F.lit(ALL_MARKETS))
    sp = (t.spend.withColumn("m", F.explode(F.when(F.col("market_id") == ALL_MARKETS,
                                                   F.array(F.lit(ALL_MARKETS))).otherwise(both)))
          .groupBy("m", week_start("spend_date").alias("week"))
          .agg(F.sum("amount").cast("double").alias("spend")))
    def people(day: str, name: str) -> DataFrame:
        weekly = (t.applicants.where(F.col(day).isNotNull())
                  .groupBy(F.col("market_id").alias("m"), week_start(day).alias("week"))
                  .agg(F.count(F.lit(1)).cast("double").alias(name)))
        return with_total(weekly, "m", ALL_MARKETS, [name])

    apps, new = people("applied_date", "applicants"), people("first_job_date", "new_workers")
    # Workers may shift in several markets: market 0 unites the markets' sets of workers.
    workers = id_bitmaps(t.shifts, [F.col("market_id").alias("m"), week_start("check_in").alias("week")],
                         "worker_id", ["shift_seconds"])
    own_and_all = workers.withColumn("m", F.explode(F.array("m", F.lit(ALL_MARKETS))))
    united = merge_bitmaps(own_and_all, ["m", "week"], ["shift_seconds"])
    sup = count_ids(united, ["m", "week"], ["shift_seconds"]).select(
        "m", "week", F.col("ids").cast("double").alias("wad"), (F.col("shift_seconds") / 3600.0).alias("hours"))
    # Market x week rows, written once: the week range below and the grid join
    # both read them, so the four fact aggregates run a single time.
    facts = materialize(sp.join(apps, ["m", "week"], "full").join(new, ["m", "week"], "full")
                        .join(sup, ["m", "week"], "full"), "quarterly_facts")
    span = facts.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    # Dense market x week grid: each market row expands to the global week range.
    grid = (date_spine(with_scalars(facts.select("m").distinct(), span), "lo", "hi", "week")
            .select("m", F.col("period").alias("week")))
    vals = ["spend", "applicants", "new_workers", "wad", "hours"]
    g = (grid.join(facts, ["m", "week"], "left")
         .withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in vals}))
    return (g.groupBy(F.col("m").cast("int").alias("market_id"),
                      F.trunc("week", "quarter").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("weeks"), *[F.avg(c).alias(c) for c in vals]))


def quarterly_history(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly spend, applicants, new workers, active workers and hours per
    calendar quarter, per market and for all markets (market 0)."""
    return quarterly_history_frame(Tables(spark, root))


# ---------------------------------------------------------------------------
# forecast cube


def latest_snapshot_frame(cube: DataFrame, scope: list[int] | None = None) -> DataFrame:
    newest = cube.agg(F.max("created_at").alias("_newest"))
    in_scope = F.lit(True) if scope is None else F.col("market_id").isin(list(scope))
    return (with_scalars(cube, newest)
            .where(~in_scope | (F.col("created_at") == F.col("_newest")))
            .drop("_newest"))


def latest_forecast_snapshot(spark: SparkSession, root: str, *, scope=None) -> DataFrame:
    """Forecast rows of the newest snapshot for in-scope markets (default all);
    markets out of scope pass through unchanged."""
    return latest_snapshot_frame(Tables(spark, root).forecast_cube, scope)


OUTCOMES = ["applicants", "new_workers", "wad", "hours"]


def scenario_rollup_frame(cube: DataFrame, horizon: int = 2, scope=None) -> DataFrame:
    rows = latest_snapshot_frame(cube, scope).where(
        (F.col("horizon_spend") == 0) & (F.col("horizon_conv") <= horizon))
    weekly = (rows.groupBy("market_id", "scenario", "active_week")
              .agg(F.avg("spending").alias("spend"), *[F.sum(c).alias(c) for c in OUTCOMES])
              .where(F.col("spend") != 0))
    agg = (weekly.groupBy("market_id", "scenario")
           .agg(F.avg("spend").alias("spend"), *[F.avg(c).alias(c) for c in OUTCOMES]))
    return agg.select("market_id", "scenario", "spend", *OUTCOMES,
                      safe_div("spend", "applicants").alias("cpa"),
                      safe_div("spend", "new_workers").alias("cpd"),
                      safe_div("spend", "wad").alias("cpwad"),
                      safe_div("spend", "hours").alias("cph"))


def scenario_rollup(spark: SparkSession, root: str, *, horizon: int = 2) -> DataFrame:
    """Forecast horizons collapsed per market, scenario and week, then averaged
    over weeks, with cost per applicant, new worker, active worker and hour."""
    return scenario_rollup_frame(Tables(spark, root).forecast_cube, horizon)


def marginal_cost_frame(rollup: DataFrame, first: str = "null", hours_factor: float = 1.0
                        ) -> DataFrame:
    order = Window.partitionBy("market_id").orderBy("spend", "scenario")
    df = rollup.withColumn("hours", F.col("hours") * F.lit(hours_factor))
    prev_spend = F.lag("spend").over(order)
    cols = {}
    for o in OUTCOMES:
        d_o = F.col(o) - F.lag(o).over(order)
        step = F.when(d_o != 0, safe_div(F.col("spend") - prev_spend, d_o))
        if first == "own":
            step = F.when(prev_spend.isNull(), safe_div("spend", o)).otherwise(step)
        cols[f"m_{o}"] = step
    df = df.withColumns(cols)
    return df.select("market_id", "scenario", "spend", *[f"m_{o}" for o in OUTCOMES],
                     safe_div("spend", "new_workers").alias("avg_new_workers"),
                     *[safe_div("spend", o).alias(f"avg_{o}") for o in OUTCOMES
                       if o != "new_workers"])


MARGINAL_COLUMNS = ["market_id", "scenario", "spend", "m_applicants", "m_new_workers", "m_wad",
                    "m_hours", "avg_new_workers"]


def marginal_cost(spark: SparkSession, root: str, *, first: str = "null",
                  hours_factor: float = 1.0) -> DataFrame:
    """Change in spend over change in each outcome between consecutive
    scenarios of a market (ordered by spend), plus average cost per new worker."""
    rollup = scenario_rollup_frame(Tables(spark, root).forecast_cube)
    return marginal_cost_frame(rollup, first, hours_factor).select(*MARGINAL_COLUMNS)


# ---------------------------------------------------------------------------
# projections


def projection_kernels_by_horizon(landing: DataFrame, retention: DataFrame, horizons
                                  ) -> DataFrame:
    """Per market and ``horizon`` H: sum of landing up to H (``k_new``), and the
    convolution sum over i + j <= H of landing[i] x retention[j] (``k_wad``).

    The convolution is written as ``sum_i L[i] * Rcum[H - i]`` with ``Rcum`` the
    running sum of retention, so each landing point is paired with one running
    sum per horizon through an equi-join on (market, H - i), never with all
    retention points.  Every horizon comes out of the same plan.
    """
    hs = sorted({int(h) for h in horizons})
    top = hs[-1]
    lnd = landing.where(F.col("h").between(0, top)).select("market_id", "h", "landing")
    ret = retention.where(F.col("t").between(0, top)).select("market_id", "t", "retention")
    # Dense 0..top spine per market so that missing retention points count as 0.
    spine = (ret.select("market_id").distinct()
             .select("market_id", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("t")))
    rcum = (spine.join(ret, ["market_id", "t"], "left")
            .withColumn("rcum", F.sum(F.coalesce("retention", F.lit(0.0))).over(
                Window.partitionBy("market_id").orderBy("t").rowsBetween(
                    Window.unboundedPreceding, 0)))
            .select("market_id", "t", "rcum"))
    at = F.filter(F.array(*[F.lit(h) for h in hs]), lambda v: v >= F.col("h"))
    pairs = (lnd.withColumn("horizon", F.explode(at))
             .withColumn("t", F.col("horizon") - F.col("h")))
    return (pairs.join(rcum, ["market_id", "t"], "left")
            .groupBy("market_id", "horizon")
            .agg(F.sum("landing").alias("k_new"),
                 F.sum(F.col("landing") * F.coalesce("rcum", F.lit(0.0))).alias("k_wad")))


def projection_kernels(landing: DataFrame, retention: DataFrame, horizon: int = MAX_H
                       ) -> DataFrame:
    """Per market: the kernels of :func:`projection_kernels_by_horizon` at one horizon."""
    return projection_kernels_by_horizon(landing, retention, [horizon]).drop("horizon")


def default_plans(applicants: DataFrame) -> DataFrame:
    """Plans when none are given: each market's mean weekly applicants so far
    (from the same cohort aggregate as the landing curve)."""
    weekly = cohort_landings(applicants).groupBy("market_id", "cohort").agg(F.sum("n").alias("n"))
    return weekly.groupBy("market_id").agg(F.avg("n").alias("applicants"))


def cohort_projection_frame(plans: DataFrame, landing: DataFrame, retention: DataFrame,
                            horizon: int = MAX_H, hours_per_wad: float = HOURS_PER_WAD
                            ) -> DataFrame:
    k = projection_kernels(landing, retention, horizon)
    j = plans.join(k, "market_id", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("k_new", "k_wad")})
    wad = F.col("applicants") * F.col("k_wad")
    return j.select(F.col("market_id").cast("int"), F.col("applicants").cast("double"),
                    (F.col("applicants") * F.col("k_new")).alias("new_workers"),
                    wad.alias("wad"), (wad * hours_per_wad).alias("hours"))


def cohort_projection(spark: SparkSession, root: str, *, plans: DataFrame | None = None,
                      horizon: int = MAX_H, hours_per_wad: float = HOURS_PER_WAD) -> DataFrame:
    """New workers, active worker-weeks and hours projected from planned
    applicants by convolving each market's landing and retention curves
    (default plans: each market's mean weekly applicants)."""
    t = Tables(spark, root)
    plans = plans if plans is not None else default_plans(t.applicants)
    return cohort_projection_frame(plans, landing_curve_frame(t.applicants),
                                   retention_curve_frame(t.deliveries), horizon, hours_per_wad)


def instant_projection_frame(plans: DataFrame, retention: DataFrame,
                             rate: float = FLAT_CONVERSION, horizon: int = MAX_H,
                             lifetime_hours: float = LIFETIME_HOURS) -> DataFrame:
    rsum = (retention.where(F.col("t").between(0, horizon)).groupBy("market_id")
            .agg(F.sum("retention").alias("rsum")))
    j = plans.join(rsum, "market_id", "left")
    new = F.col("applicants") * F.lit(rate)
    return j.select(F.col("market_id").cast("int"), F.col("applicants").cast("double"),
                    new.alias("new_workers"),
                    (new * F.coalesce("rsum", F.lit(0.0))).alias("wad"),
                    (new * F.lit(lifetime_hours)).alias("hours"))


def instant_projection(spark: SparkSession, root: str, *, plans: DataFrame | None = None,
                       rate: float = FLAT_CONVERSION, horizon: int = MAX_H) -> DataFrame:
    """Outcomes from planned applicants with no landing delay: a flat
    conversion rate, then retention for active weeks and lifetime hours."""
    t = Tables(spark, root)
    if plans is None:
        plans = (t.deliveries.select("market_id").distinct()
                 .join(default_plans(t.applicants), "market_id"))
    return instant_projection_frame(plans, retention_curve_frame(t.deliveries), rate, horizon)


# ---------------------------------------------------------------------------
# market blend, calibration and unit conversion


def unsound_markets(marginal: DataFrame, cap: float | None) -> DataFrame:
    """Markets where more spend brought fewer applicants or new workers, or, given
    ``cap``, where an hour cost more than it (the forecast understates hours)."""
    unsound = (F.col("m_applicants") < 0) | (F.col("m_new_workers") < 0)
    if cap is not None:
        unsound = unsound | (F.col("m_hours") / HOURS_UNDERSTATED > cap)
    return marginal.where(unsound).select("market_id").distinct()


def market_blend_frame(marginal: DataFrame, cap: float = 120.0) -> DataFrame:
    kept = (marginal.where(F.col("market_id") != ALL_MARKETS)
            .join(unsound_markets(marginal, cap), "market_id", "left_anti"))
    return (kept.groupBy("scenario")
            .agg(F.countDistinct("market_id").alias("markets"),
                 *[weighted_mean(m, "spend").alias(m) for m in ("m_new_workers", "m_wad", "m_hours")]))


def market_blend(spark: SparkSession, root: str, *, cap: float = 120.0) -> DataFrame:
    """Spend-weighted mean marginal costs per scenario over the markets that never
    show a negative marginal cost or one per hour above the cap."""
    rollup = scenario_rollup_frame(Tables(spark, root).forecast_cube)
    return market_blend_frame(marginal_cost_frame(rollup), cap)


def blend_calibration_frame(rollup: DataFrame, actual_weekly_applicants: DataFrame,
                            cap: float | None = None, factors: DataFrame | None = None) -> DataFrame:
    """Blend markets, rescale spend to the pooled forecast, calibrate outcomes.

    1. Spend-weighted means of spend and outcomes per scenario over the markets
       that :func:`unsound_markets` leaves.
    2. ``spend_scaled`` = spend x pooled (market 0) applicants / blended applicants.
    3. Outcomes are multiplied by factors: per scenario if ``factors`` is given
       (scenario, applicants_factor, new_workers_factor, wad_factor, hours_factor),
       else one flat factor for applicants and new workers - actual weekly
       applicants over the pooled forecast of the lowest-spend scenario.
    4. Marginal costs are recomputed between consecutive scenarios.
    """
    kept = (rollup.where(F.col("market_id") != ALL_MARKETS)
            .join(unsound_markets(marginal_cost_frame(rollup), cap), "market_id", "left_anti"))
    w = F.col("spend")
    blend = (kept.groupBy("scenario")
             .agg(*[safe_div(F.sum(F.col(c) * w), F.sum(w)).alias(c) for c in ["spend"] + OUTCOMES]))
    pooled = rollup.where(F.col("market_id") == ALL_MARKETS).select(
        "scenario", F.col("spend").alias("pooled_spend"),
        F.col("applicants").alias("pooled_applicants"))
    df = blend.join(pooled, "scenario", "left").withColumn(
        "spend_scaled", F.col("spend") * safe_div("pooled_applicants", "applicants"))
    if factors is None:
        base = (pooled.orderBy("pooled_spend", "scenario").limit(1)
                .select(F.col("pooled_applicants").alias("base_forecast")))
        flat = (with_scalars(actual_weekly_applicants, base)
                .select(safe_div("actual", "base_forecast").alias("f")))
        df = with_scalars(df, flat).withColumns({
            "applicants_factor": F.coalesce("f", F.lit(1.0)),
            "new_workers_factor": F.coalesce("f", F.lit(1.0)),
            "wad_factor": F.lit(1.0), "hours_factor": F.lit(1.0)}).drop("f")
    else:
        df = df.join(factors, "scenario", "left")
    # Keep the blend's unit costs, apply the factors to the outcomes.
    df = df.withColumns({o: F.col("spend_scaled") * safe_div(o, "spend")
                         * F.coalesce(F.col(f"{o}_factor"), F.lit(1.0)) for o in OUTCOMES})
    order = Window.orderBy("spend_scaled", "scenario")
    d_spend = F.col("spend_scaled") - F.lag("spend_scaled").over(order)
    return df.select(
        "scenario", "spend", "spend_scaled", *OUTCOMES,
        *[F.when((F.col(o) - F.lag(o).over(order)) != 0,
                 safe_div(d_spend, F.col(o) - F.lag(o).over(order))).alias(f"m_{o}")
          for o in ("new_workers", "wad", "hours")],
        safe_div("spend_scaled", "applicants").alias("avg_cpa"),
        safe_div("spend_scaled", "new_workers").alias("avg_cpd"))


def recent_weekly_applicants(applicants: DataFrame, weeks: int = 4) -> DataFrame:
    """One row: mean weekly applicants over the last ``weeks`` complete weeks."""
    weekly = (applicants.groupBy(week_start("applied_date").alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    last = weekly.agg(F.max("week").alias("last"))
    return (with_scalars(weekly, last)
            .where((F.col("week") < F.col("last"))
                   & (F.col("week") >= F.date_sub("last", 7 * weeks)))
            .agg(F.avg("n").alias("actual")))


def blend_calibration(spark: SparkSession, root: str, *, cap: float | None = None,
                      factors: DataFrame | None = None) -> DataFrame:
    """Blended scenario curve rescaled to pooled forecast volumes and calibrated
    to actual applicant volumes, with marginal costs recomputed."""
    t = Tables(spark, root)
    return blend_calibration_frame(scenario_rollup_frame(t.forecast_cube),
                                   recent_weekly_applicants(t.applicants), cap, factors)


def unit_ratios(retention: DataFrame, horizons=(26, 52, 260)) -> DataFrame:
    """Per market: active worker-weeks per new worker within each horizon."""
    return (retention.groupBy("market_id")
            .agg(*[F.sum(F.when(F.col("t") < h, F.col("retention"))).alias(f"wpw_{h}")
                   for h in horizons]))


def cost_unit_frame(marginal: DataFrame, retention: DataFrame,
                    hours_per_wad: float = HOURS_PER_WAD) -> DataFrame:
    r = unit_ratios(retention)
    j = marginal.select("market_id", "scenario", "m_new_workers").join(r, "market_id", "left")
    out = {}
    for h, label in ((26, "26"), (52, "52"), (260, "life")):
        cpwad = safe_div("m_new_workers", f"wpw_{h}")
        out[f"cpwad_{label}"] = cpwad
        out[f"cph_{label}"] = cpwad / hours_per_wad
    return j.select("market_id", "scenario", *[out[k].alias(k) for k in
                                               ("cpwad_26", "cpwad_52", "cpwad_life",
                                                "cph_26", "cph_52", "cph_life")])


def cost_unit_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Marginal cost per new worker turned into cost per active worker-week and
    per hour at 26 weeks, 52 weeks and lifetime, from each market's retention."""
    t = Tables(spark, root)
    marginal = marginal_cost_frame(scenario_rollup_frame(t.forecast_cube))
    return cost_unit_frame(marginal, retention_curve_frame(t.deliveries, max_t=259))
