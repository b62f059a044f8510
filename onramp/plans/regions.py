"""Regional analyses: mapping stores to markets, worker location, monthly
activity, penetration of the population, growth and seasonality.

``markets`` is a fixed-size dimension (one row per submarket), so lookups
against it are broadcast.  Everything that scales with the data - applicants,
deliveries, shifts - is aggregated to market (and period) grain first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import (LOCAL_TZ, clip_upper, div0, month_start, normalize_city,
                                      normalize_state, safe_div, to_local, week_start)
from onramp.operators.scalars import with_scalars
from onramp.plans.calendar import date_spine
from onramp.plans.funnel import to_date
from onramp.sources.sinks import CSV_OPTIONS, read_current, scratch_path, write_csv
from onramp.sources.tables import Tables

# Age bands for regional worker counts: (label, lowest age, highest age).
REGION_AGE_BANDS = [("18-24", 18, 24), ("25-44", 25, 44), ("45+", 45, None)]
# Age bands for seasonality splits.
SEASONALITY_AGE_BANDS = [("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
                         ("45+", 45, None)]
UNKNOWN_BAND = "unknown"


def age_band(age: Column, bands=REGION_AGE_BANDS) -> Column:
    """First matching band; NULL, under-18 and unmatched ages are 'unknown'."""
    expr = None
    for label, lo, hi in bands:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(UNKNOWN_BAND))


def worker_ages(applicants: DataFrame) -> DataFrame:
    """Age per worker id (the earliest applicant row when a worker has several)."""
    return (applicants.where(F.col("worker_id").isNotNull()).groupBy("worker_id")
            .agg(F.min_by("age", "applicant_id").alias("age")))


# ---------------------------------------------------------------------------
# store to market mapping


def market_places(markets: DataFrame) -> DataFrame:
    """Markets with city and state parsed from 'City, ST' and normalised."""
    name = F.col("name")
    has_comma = name.contains(",")
    city = F.when(has_comma, F.regexp_extract(name, r"^(.*),[^,]*$", 1))
    state = F.when(has_comma, F.regexp_extract(name, r",([^,]*)$", 1))
    return markets.select("market_id", "name", normalize_city(city).alias("city"),
                          normalize_state(state).alias("state"))


def store_market_frame(stores: DataFrame, markets: DataFrame) -> DataFrame:
    places = (market_places(markets).where(F.col("city").isNotNull() & F.col("state").isNotNull())
              .groupBy("city", "state").agg(F.min("market_id").alias("market_id")))
    s = stores.select("store_id", "is_test", normalize_city("city").alias("city"),
                      normalize_state("state").alias("state"))
    j = s.join(F.broadcast(places), ["city", "state"], "left")
    return j.select("store_id", "is_test", "market_id",
                    F.col("market_id").isNotNull().alias("mapped"))


def store_market_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each store's market, matched on normalised city and state of the market name."""
    t = Tables(spark, root)
    return store_market_frame(t.stores, t.markets)


def store_name_matching_frame(stores: DataFrame, markets: DataFrame) -> DataFrame:
    cities = (stores.select(normalize_city("city").alias("city"),
                            normalize_state("state").alias("state")).distinct())
    places = market_places(markets).select(
        "market_id", "name", F.col("city").alias("m_city"), F.col("state").alias("m_state"))
    j = cities.join(F.broadcast(places), cities["state"] == places["m_state"], "left")
    exact = F.col("m_city") == F.col("city")
    sub = F.col("m_city").contains(F.col("city")) | F.col("city").contains(F.col("m_city"))
    tier = F.when(exact, 0).when(sub, 1)
    best = (j.withColumn("tier", tier)
            .groupBy("city", "state")
            .agg(F.min(F.when(F.col("tier").isNotNull(),
                              F.struct(F.col("tier").alias("tier"),
                                       F.length("name").alias("len"),
                                       F.col("market_id").alias("market_id"))))
                 .alias("b")))
    return best.select(
        "city", "state", F.col("b.market_id").alias("market_id"),
        F.when(F.col("b.tier") == 0, "exact").when(F.col("b.tier") == 1, "substring")
         .otherwise("none").alias("tier"))


def store_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store city names matched to markets of the same state: exact
    (saint variants equal), else by substring, else unmatched."""
    t = Tables(spark, root)
    return store_name_matching_frame(t.stores, t.markets)


# ---------------------------------------------------------------------------
# location and activity


def last_location_frame(t: Tables) -> DataFrame:
    last = (t.deliveries.where(F.col("is_valid")).groupBy("worker_id")
            .agg(F.max(F.struct("created_at", "delivery_id", "store_id")).alias("d"))
            .select("worker_id", F.col("d.store_id").alias("store_id")))
    mapped = store_market_frame(t.stores, t.markets).select("store_id", "market_id")
    j = (last.join(mapped, "store_id", "left").join(worker_ages(t.applicants), "worker_id", "left")
         .withColumn("band", age_band(F.col("age"))))
    return j.groupBy("market_id", "band").agg(F.countDistinct("worker_id").alias("workers"))


def last_location_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Workers counted by the market of their latest delivery's store and age band."""
    return last_location_frame(Tables(spark, root))


def regional_activity_frame(t: Tables) -> DataFrame:
    apps = (t.applicants.groupBy("market_id", month_start("applied_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("applicants")))
    mapped = store_market_frame(t.stores, t.markets).where(
        F.col("mapped") & ~F.col("is_test")).select("store_id", "market_id")
    dl = (t.deliveries.where(F.col("is_valid")).select("store_id", "worker_id", "active_date")
          .join(mapped, "store_id")
          .groupBy("market_id", month_start("active_date").alias("month"))
          .agg(F.count(F.lit(1)).alias("deliveries"),
               F.countDistinct("worker_id").alias("active_workers")))
    j = apps.join(dl, ["market_id", "month"], "full")
    return j.select("market_id", "month",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("applicants", "deliveries", "active_workers")])


def regional_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly applicants, deliveries and active workers per market; deliveries
    are placed by their store's location, test and unmapped stores left out."""
    return regional_activity_frame(Tables(spark, root))


def penetration_frame(t: Tables, snapshot: dt.date | None = None, cap: float = 1.0
                      ) -> DataFrame:
    apps = t.applicants
    if snapshot is None:
        bound = apps.agg(F.max(month_start("applied_date")).alias("snap"))
    else:
        bound = apps.sparkSession.range(1).select(month_start(F.lit(snapshot)).alias("snap"))
    bound = bound.withColumn("snap_end", F.last_day("snap"))
    cum = (with_scalars(apps, bound).where(F.col("applied_date") <= F.col("snap_end"))
           .groupBy("market_id")
           .agg(F.count(F.lit(1)).alias("cumulative"),
                F.sum(F.col("age").between(18, 24).cast("long")).alias("young")))
    active = (with_scalars(t.deliveries.where(F.col("is_valid")), bound)
              .where((F.col("active_date") >= F.col("snap")) & (F.col("active_date") <= F.col("snap_end")))
              .groupBy("market_id").agg(F.countDistinct("worker_id").alias("active")))
    m = (t.markets.select("market_id", "age18plus", "age18_24")
         .join(cum, "market_id", "left").join(active, "market_id", "left")
         .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long")
                       for c in ("cumulative", "young", "active")}))
    pooled = m.agg(F.lit(0).alias("market_id"),
                   *[F.sum(c).cast("long").alias(c) for c in
                     ("age18plus", "age18_24", "cumulative", "young", "active")])
    both = m.unionByName(pooled)
    return both.select(
        F.col("market_id").cast("int"), "cumulative", "young", "active",
        clip_upper(safe_div("cumulative", "age18plus"), cap).alias("pen_adult"),
        clip_upper(safe_div("young", "age18_24"), cap).alias("pen_young"),
        clip_upper(safe_div("active", "age18plus"), cap).alias("pen_active"))


def market_penetration(spark: SparkSession, root: str, *, snapshot=None,
                       cap: float = 1.0) -> DataFrame:
    """Cumulative applicants and active workers over each market's adult and
    young-adult population at a snapshot month, capped, plus a pooled market 0."""
    return penetration_frame(Tables(spark, root), to_date(snapshot), cap)


def cumulative_growth_frame(applicants: DataFrame) -> DataFrame:
    signups = (applicants.groupBy("market_id", month_start("applied_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("signups")))
    firsts = (applicants.where(F.col("first_job_date").isNotNull())
              .groupBy("market_id", month_start("first_job_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("first_jobs")))
    span = applicants.agg(F.min(month_start("applied_date")).alias("lo"),
                          F.max(month_start("applied_date")).alias("hi"))
    # Dense market x month grid: each market row expands to the global month range.
    grid = (date_spine(with_scalars(applicants.select("market_id").distinct(), span),
                       "lo", "hi", "month")
            .select("market_id", F.col("period").alias("month")))
    j = (grid.join(signups, ["market_id", "month"], "left")
         .join(firsts, ["market_id", "month"], "left")
         .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long")
                       for c in ("signups", "first_jobs")}))
    w = Window.partitionBy("market_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return j.select("market_id", "month", "signups", "first_jobs",
                    F.sum("signups").over(w).cast("long").alias("cum_signups"),
                    F.sum("first_jobs").over(w).cast("long").alias("cum_first_jobs"))


def cumulative_growth(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups and first jobs per market and month with running totals, over
    a dense market x month grid."""
    return cumulative_growth_frame(Tables(spark, root).applicants)


def growth_between_frame(t: Tables, d1: dt.date, d2: dt.date, top_n: int = 100) -> DataFrame:
    counts = (t.applicants.groupBy("market_id")
              .agg(F.sum((F.col("applied_date") <= F.lit(d1)).cast("long")).alias("at_d1"),
                   F.sum((F.col("applied_date") <= F.lit(d2)).cast("long")).alias("at_d2")))
    rank = F.row_number().over(Window.orderBy(F.col("age18plus").desc(), F.col("market_id")))
    # Ranking runs over the fixed-size markets table, not over applicants.
    ranked = (t.markets.select("market_id", "age18plus").withColumn("rank", rank.cast("int"))
              .where(F.col("rank") <= top_n))
    j = (ranked.join(counts, "market_id", "left")
         .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("at_d1", "at_d2")}))
    j = j.withColumn("growth", F.col("at_d2") - F.col("at_d1"))
    return j.select("market_id", "rank", "at_d1", "at_d2", "growth",
                    safe_div("growth", "at_d1").alias("growth_pct"),
                    safe_div("at_d2", "age18plus").alias("share"))


def growth_between_cutoffs(spark: SparkSession, root: str, *, d1=None, d2=None,
                           top_n: int = 100) -> DataFrame:
    """Cumulative applicants at two cut-off dates (default: the last application
    date and a year before it) for the largest markets by adult population."""
    t = Tables(spark, root)
    if d2 is None:
        d2 = t.applicants.agg(F.max("applied_date")).first()[0]
    d2 = to_date(d2)
    d1 = to_date(d1) if d1 is not None else d2 - dt.timedelta(days=365)
    return growth_between_frame(t, d1, d2, top_n)


METRIC_DESCRIPTIONS = {
    "applicants": "Distinct applicants who applied in the month, by applicant market.",
    "deliveries": "Valid deliveries in the month, placed by store location.",
    "active_workers": "Distinct workers with a valid delivery in the month, by store location.",
}


def published_metrics_frame(activity: DataFrame, markets: DataFrame, as_of: dt.date
                            ) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("dataset"), F.lit(d).alias("description"),
                              F.col(m).cast("long").alias("value"))
                     for m, d in METRIC_DESCRIPTIONS.items()])
    names = F.broadcast(markets.select("market_id", F.col("name").alias("geo_value")))
    return (activity.join(names, "market_id", "left")
            .select(F.lit(as_of).alias("as_of"), "geo_value", "month", F.inline(rows))
            .select("as_of", "dataset", "description", F.lit("market").alias("geo_split"),
                    "geo_value", F.lit("all").alias("category"), F.col("month").alias("period"),
                    "value"))


def published_metrics(spark: SparkSession, root: str, *, as_of=None, out: str | None = None
                      ) -> DataFrame:
    """Monthly market metrics in the long publishing layout, written as headed
    CSV that replaces the previous export at ``out`` (default: a new folder
    under the shared checkpoint folder); returns the rows exported."""
    t = Tables(spark, root)
    as_of = to_date(as_of) or dt.date.today()
    df = published_metrics_frame(regional_activity_frame(t), t.markets, as_of)
    out = out or scratch_path(spark, "published_metrics")
    write_csv(df, out)
    return read_current(spark, out, "csv", CSV_OPTIONS).select(
        *[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


# ---------------------------------------------------------------------------
# seasonality and weekly active workers


def seasonality_frame(shifts: DataFrame, applicants: DataFrame,
                      bands=SEASONALITY_AGE_BANDS) -> DataFrame:
    s = (shifts.select("worker_id", "check_in", "shift_seconds", "deliveries")
         .join(worker_ages(applicants), "worker_id", "left")
         .withColumn("band", age_band(F.col("age"), bands)))
    slices = F.array(
        F.struct(F.lit("week").alias("slice"),
                 F.date_format(week_start("check_in"), "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("hour").alias("slice"),
                 F.hour("check_in").cast("string").alias("period")))
    s = s.select("worker_id", "shift_seconds", "deliveries", "band", F.inline(slices))
    agg = (s.groupBy("slice", "period", "band")
           .agg(F.countDistinct("worker_id").alias("workers"),
                (F.sum("shift_seconds") / 3600.0).alias("hours"),
                F.sum("deliveries").cast("long").alias("deliveries")))
    per = Window.partitionBy("slice", "period")
    return agg.select("slice", "period", "band", "workers", "hours", "deliveries",
                      *[safe_div(F.col(c), F.sum(c).over(per)).alias(f"{c}_share")
                        for c in ("workers", "hours", "deliveries")])


def age_band_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each age band's share of active workers, hours and deliveries by week
    and by hour of day."""
    t = Tables(spark, root)
    return seasonality_frame(t.shifts, t.applicants)


SUMMER_MONTHS = (7, 8)


def young_worker_seasonality_frame(shifts: DataFrame, applicants: DataFrame,
                                   young=("18-24", 18, 24), summer=SUMMER_MONTHS) -> DataFrame:
    """Young workers' weekly share of workers and hours, averaged per year,
    season and market.

    Completed shifts only (check-out after check-in).  Per market and Monday
    week: workers and young workers (distinct), hours and young hours; then
    share and hours per young worker; then the mean of each weekly value over
    the weeks of a (year, season), season being 'summer' for weeks starting in
    the ``summer`` months.
    """
    label, lo, hi = young
    s = (shifts.where(F.col("check_out").isNotNull() & (F.col("check_out") > F.col("check_in")))
         .select("worker_id", "market_id", week_start("check_in").alias("week"),
                 (F.col("shift_seconds") / 3600.0).alias("hours"))
         .join(worker_ages(applicants), "worker_id", "left")
         .withColumn("is_young", F.coalesce(F.col("age").between(lo, hi), F.lit(False))))
    weekly = (s.groupBy("market_id", "week")
              .agg(F.countDistinct(F.when(F.col("is_young"), F.col("worker_id")))
                   .alias("young_workers"),
                   F.countDistinct("worker_id").alias("workers"),
                   F.sum(F.when(F.col("is_young"), F.col("hours"))).alias("young_hours"),
                   F.sum("hours").alias("hours"))
              .withColumns({
                  "worker_share": div0("young_workers", "workers"),
                  "hours_share": div0("young_hours", "hours"),
                  "hours_per_young_worker": safe_div("young_hours", "young_workers")}))
    season = F.when(F.month("week").isin(list(summer)), "summer").otherwise("not_summer")
    return (weekly.groupBy(F.year("week").alias("year"), season.alias("season"), "market_id")
            .agg(F.count(F.lit(1)).alias("weeks"),
                 *[F.avg(c).alias(c) for c in ("young_workers", "workers", "worker_share",
                                                "young_hours", "hours", "hours_share",
                                                "hours_per_young_worker")]))


def young_worker_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Young (18-24) workers' weekly share of workers and hours, summer weeks
    against the rest of each year, per market."""
    t = Tables(spark, root)
    return young_worker_seasonality_frame(t.shifts, t.applicants)


def hourly_supply_frame(shifts: DataFrame, deliveries: DataFrame, tz: str = LOCAL_TZ
                        ) -> DataFrame:
    """Online hours and deliveries per local week and hour of day.

    Each completed shift is split over the clock hours it spans (a shift covers
    a handful of hours, so the explode is bounded per row) and each hour gets
    the seconds of overlap; deliveries count in the local hour they were
    created.  Hours are cut in UTC and named in local time afterwards, so a
    shift keeps its length when clocks change; ``tz`` must differ from UTC by
    whole hours.
    """
    s = (shifts.where(F.col("check_out").isNotNull() & (F.col("check_out") > F.col("check_in")))
         .select(F.col("check_in").alias("s"), F.col("check_out").alias("e"))
         .withColumn("h", F.explode(F.sequence(F.date_trunc("hour", "s"),
                                               F.date_trunc("hour", "e"),
                                               F.expr("INTERVAL 1 HOUR"))))
         .withColumn("overlap", F.unix_micros(F.least(F.col("e"), F.col("h") + F.expr(
             "INTERVAL 1 HOUR")).cast("timestamp")) - F.unix_micros(
             F.greatest(F.col("s"), F.col("h")).cast("timestamp"))))
    online = (s.where(F.col("overlap") > 0).withColumn("h", to_local(F.col("h"), tz))
              .groupBy(week_start("h").alias("week"), F.hour("h").alias("hour"))
              .agg((F.sum("overlap") / 3.6e9).alias("online_hours")))
    dl = (deliveries.where(F.col("is_valid"))
          .select(to_local(F.col("created_at"), tz).alias("t"))
          .groupBy(week_start("t").alias("week"), F.hour("t").alias("hour"))
          .agg(F.count(F.lit(1)).alias("deliveries")))
    j = online.join(dl, ["week", "hour"], "full")
    return j.select("week", F.col("hour").cast("int"),
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
                    F.coalesce("online_hours", F.lit(0.0)).alias("online_hours"),
                    safe_div(F.coalesce("deliveries", F.lit(0)), "online_hours")
                    .alias("deliveries_per_online_hour"))


def hourly_supply_profile(spark: SparkSession, root: str, *, tz: str = LOCAL_TZ) -> DataFrame:
    """Online hours and deliveries per local week and hour of day."""
    t = Tables(spark, root)
    return hourly_supply_frame(t.shifts, t.deliveries, tz)


def monthly_mean_wad_frame(deliveries: DataFrame) -> DataFrame:
    weekly = (deliveries.where(F.col("is_valid"))
              .groupBy("market_id", week_start("active_date").alias("week"))
              .agg(F.countDistinct("worker_id").alias("wad")))
    return (weekly.groupBy("market_id", month_start("week").alias("month"))
            .agg(F.count(F.lit(1)).alias("weeks"), F.avg("wad").alias("mean_wad"),
                 F.max("wad").cast("long").alias("max_wad")))


def monthly_mean_wad(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active workers per market, averaged over the weeks of each month."""
    return monthly_mean_wad_frame(Tables(spark, root).deliveries)
