"""Applicant onboarding funnel: milestones, quality flags, weekly and daily funnels.

The funnel job turns raw onboarding events into one row per applicant holding
the first local time of each milestone (``applicant_milestones``), counts per
application week how many applicants reached each milestone that same week
(``weekly_step_funnel``) and derives pooled conversion rates from those counts
(``weekly_conversion_rates``).  The variance report built on the rates lives in
:mod:`onramp.plans.variance`.

Shape of the plans: every event log is reduced to one row per link (or worker)
with a single conditional aggregate - ``min(CASE WHEN step = ... THEN ts END)``
for all steps at once - before it is joined to applicants.  The hot QA link,
which fires a tenth of all events, therefore becomes one row after the
map-side partial aggregate, and each event table is scanned exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import (LOCAL_TZ, div0, minutes_crossed, safe_div, to_local,
                                      week_start)
from onramp.operators.events import any_true, first_by_time, first_time, last_by_time
from onramp.operators.joins import left_join_nullable
from onramp.operators.scalars import with_scalars
from onramp.plans.calendar import date_spine
from onramp.sources.sinks import publish_table, scratch_path
from onramp.sources.tables import Tables

# Onboarding milestones in funnel order.
MILESTONES = [
    "vehicle_rendered", "vehicle_submitted", "idv_rendered", "idv_submitted", "idv_approved",
    "bgc_rendered", "bgc_submitted", "account_activated", "first_shift_check_in",
]
# Milestones read directly from step_events rows of the same step name.
STEP_MILESTONES = ["vehicle_rendered", "vehicle_submitted", "idv_rendered", "idv_submitted",
                   "bgc_rendered", "bgc_submitted", "account_activated"]
INTL_BGC_STEP = "bgc_submitted_intl"
# Verification templates used only for testing; excluded unless a list is given.
EXCLUDED_TEMPLATES = ["tpl_sandbox"]
# Waitlist steps flagged individually; any other non-NULL value is "other".
WAITLIST_AFTER_VEHICLE = "WAITLIST_AFTER_VEHICLE"
WAITLIST_BEFORE_BGC = "WAITLIST_BEFORE_BGC"
BUSY_VALUES = ["busy", "very_busy"]


# ---------------------------------------------------------------------------
# parameters


def template_filter(templates=None, excluded=EXCLUDED_TEMPLATES) -> Column:
    """Allowed verification templates: an explicit list, else all but ``excluded``."""
    if templates is not None:
        return F.col("template").isin(list(templates))
    return ~F.col("template").isin(list(excluded))


def to_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def default_as_of(applicants: DataFrame) -> dt.date:
    """The run date the funnel is reported for: the day after the latest application."""
    latest = applicants.agg(F.max("applied_date")).first()[0]
    return (latest or dt.date.today()) + dt.timedelta(days=1)


def resolve_as_of(applicants: DataFrame, as_of) -> dt.date:
    return to_date(as_of) if as_of is not None else default_as_of(applicants)


# ---------------------------------------------------------------------------
# per-link and per-worker event summaries


def device_type_expr(first: Column, last: Column) -> Column:
    """'iOS' if either end is iOS, 'Android' if both are, else 'first-last'."""
    return (F.when((first == "iOS") | (last == "iOS"), F.lit("iOS"))
             .when((first == "Android") & (last == "Android"), F.lit("Android"))
             .otherwise(F.concat(first, F.lit("-"), last)))


def app_version_expr(first: Column, last: Column) -> Column:
    """The version itself when unchanged, else 'first-last' (NULL if an end is NULL)."""
    return F.when(first == last, last).otherwise(F.concat(first, F.lit("-"), last))


def step_summary(step_events: DataFrame) -> DataFrame:
    """One row per link: first UTC time of every step, device ends and waitlist flags."""
    step = F.col("step")
    submitted = (step == "vehicle_submitted") & F.col("os").isNotNull()
    wl = F.col("waitlist_step")
    aggs = [first_time("event_at", step == s).alias(s) for s in STEP_MILESTONES + [INTL_BGC_STEP]]
    aggs += [
        first_by_time("os", "event_at", submitted).alias("os_first"),
        last_by_time("os", "event_at", submitted).alias("os_last"),
        first_by_time("app_version", "event_at", submitted).alias("version_first"),
        last_by_time("app_version", "event_at", submitted).alias("version_last"),
        F.max(submitted).alias("has_device"),
        any_true(wl == WAITLIST_AFTER_VEHICLE).alias("waitlist_after_vehicle"),
        any_true(wl == WAITLIST_BEFORE_BGC).alias("waitlist_before_bgc"),
        any_true(wl.isNotNull() & ~wl.isin(WAITLIST_AFTER_VEHICLE, WAITLIST_BEFORE_BGC))
        .alias("waitlist_other"),
    ]
    return step_events.where(F.col("link").isNotNull()).groupBy("link").agg(*aggs)


def substep_column(event_type: str) -> str:
    """Column name of a verification event type ('inquiry.created' -> 'inquiry_created')."""
    return event_type.replace(".", "_")


def status_history_frame(verification_events: DataFrame, templates=None,
                         excluded=EXCLUDED_TEMPLATES, firsts=()) -> DataFrame:
    """First and last verification status per link, first approval and decline,
    and (for each event type in ``firsts``) its first time, all in one aggregate."""
    status = F.col("status")
    pair = F.struct(F.col("event_at").alias("t"), status.alias("v"))
    agg = (verification_events
           .where(F.col("link").isNotNull() & template_filter(templates, excluded))
           .groupBy("link")
           .agg(F.min(pair).alias("f"), F.max(pair).alias("l"),
                first_time("event_at", status == "approved").alias("first_approved_at"),
                first_time("event_at", status == "declined").alias("first_declined_at"),
                *[first_time("event_at", F.col("event_type") == e).alias(substep_column(e))
                  for e in firsts]))
    return agg.select(
        "link",
        F.col("f.v").alias("first_status"), F.col("f.t").alias("first_at"),
        F.col("l.v").alias("last_status"), F.col("l.t").alias("last_at"),
        "first_approved_at", "first_declined_at",
        F.when(F.col("l.v") == "approved", F.col("l.t")).alias("approved_at"),
        *[substep_column(e) for e in firsts])


def device_resolution_frame(step_events: DataFrame) -> DataFrame:
    """Device family and app version per link from the vehicle-submission events."""
    s = step_summary(step_events).where(F.col("has_device"))
    return s.select(
        "link", "os_first", "os_last",
        device_type_expr(F.col("os_first"), F.col("os_last")).alias("device_type"),
        app_version_expr(F.col("version_first"), F.col("version_last")).alias("app_version"))


def first_check_ins(shifts: DataFrame) -> DataFrame:
    return shifts.groupBy("worker_id").agg(F.min("check_in").alias("first_check_in_utc"))


# ---------------------------------------------------------------------------
# milestones


def raw_milestones_frame(applicants: DataFrame, step_events: DataFrame,
                         verification_events: DataFrame, shifts: DataFrame,
                         tz: str = LOCAL_TZ, templates=None,
                         excluded=EXCLUDED_TEMPLATES, substeps: bool = False) -> DataFrame:
    """One row per applicant with raw (not backfilled) local milestone times.

    Also carries device_type, app_version and the waitlist flags, which come
    out of the same single aggregate over ``step_events``; with ``substeps``
    also the first local time of each verification sub-event, taken in the
    same aggregate over ``verification_events`` as the approval.
    """
    firsts = VERIFICATION_EVENT_TYPES if substeps else ()
    steps = step_summary(step_events)
    status = status_history_frame(verification_events, templates, excluded, firsts).select(
        "link", "approved_at", *[substep_column(e) for e in firsts])
    base = applicants.select("applicant_id", "worker_id", "link", "applied_date",
                             "first_job_date", "phone", "market_id")
    j = base.join(steps, "link", "left").join(status, "link", "left")
    j = left_join_nullable(j, first_check_ins(shifts), "worker_id", "applicant_id")
    cols = [F.col(c) for c in ("applicant_id", "worker_id", "link", "applied_date", "phone",
                               "market_id")]
    cols += [
        F.when(F.col("has_device"), device_type_expr(F.col("os_first"), F.col("os_last")))
         .alias("device_type"),
        F.when(F.col("has_device"),
               app_version_expr(F.col("version_first"), F.col("version_last")))
         .alias("app_version"),
    ]
    for m in MILESTONES:
        if m == "bgc_submitted":
            src = F.coalesce(F.col("bgc_submitted"), F.col(INTL_BGC_STEP))
        elif m == "idv_approved":
            src = F.col("approved_at")
        elif m == "first_shift_check_in":
            src = F.col("first_check_in_utc")
        else:
            src = F.col(m)
        cols.append(to_local(src, tz).alias(m))
    cols.append(F.col("first_job_date").cast("timestamp_ntz").alias("first_job"))
    for flag in ("waitlist_after_vehicle", "waitlist_before_bgc", "waitlist_other"):
        cols.append(F.coalesce(F.col(flag), F.lit(False)).alias(flag))
    cols += [to_local(F.col(substep_column(e)), tz).alias(substep_column(e)) for e in firsts]
    return j.select(*cols)


def backfill_next(df: DataFrame, order: list[str]) -> DataFrame:
    """A missing step takes the next later step's time, cascading backwards.

    ``order`` ends with the last source column, which itself is left as is.
    """
    return df.withColumns({m: F.coalesce(*[F.col(c) for c in order[i:]])
                           for i, m in enumerate(order[:-1])})


def milestones_frame(t: Tables, tz: str = LOCAL_TZ, templates=None,
                     excluded=EXCLUDED_TEMPLATES, substeps: bool = False) -> DataFrame:
    """Backfilled milestones plus device, waitlist, phone and market columns
    (and the verification sub-event times with ``substeps``)."""
    raw = raw_milestones_frame(t.applicants, t.step_events, t.verification_events, t.shifts,
                               tz, templates, excluded, substeps)
    return backfill_next(raw, MILESTONES + ["first_job"])


MILESTONE_COLUMNS = (["applicant_id", "worker_id", "link", "applied_date", "device_type",
                      "app_version"] + MILESTONES + ["first_job"])


def applicant_milestones_frame(t: Tables, tz: str = LOCAL_TZ, templates=None) -> DataFrame:
    """One row per applicant: first local time of each onboarding milestone.

    A missing milestone takes the (backfilled) time of the next later one;
    ``first_shift_check_in`` falls back to the first job date.  Device type and
    app version come from the first and last vehicle-submission events.
    """
    return milestones_frame(t, tz, templates).select(*MILESTONE_COLUMNS)


def applicant_milestones(spark: SparkSession, root: str, *, tz: str = LOCAL_TZ,
                         templates=None, out: str | None = None) -> DataFrame:
    """Build the milestone table and replace the table at ``out`` with it (stamped
    with its build time; default: a new folder under the shared checkpoint
    folder); returns the rows written."""
    df = applicant_milestones_frame(Tables(spark, root), tz, templates)
    return publish_table(df, out or scratch_path(spark, "applicant_milestones"))


def verification_status_history(spark: SparkSession, root: str, *, templates=None) -> DataFrame:
    """Per link: first and last verification status, first approval and decline (UTC)."""
    return status_history_frame(Tables(spark, root).verification_events, templates)


def device_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per link: device family and app version from vehicle-submission events."""
    return device_resolution_frame(Tables(spark, root).step_events)


# mean-gap backfill -----------------------------------------------------------

MEAN_GAP_CAPS = {"first": 2000, "last": 1000, "other": 600}


def mean_gap_backfill_frame(raw: DataFrame, since: dt.date, caps=MEAN_GAP_CAPS) -> DataFrame:
    pairs = list(zip(MILESTONES[:-1], MILESTONES[1:]))
    gap_aggs = []
    for i, (m, nxt) in enumerate(pairs):
        cap = caps["first"] if i == 0 else caps["last"] if i == len(pairs) - 1 else caps["other"]
        gap = minutes_crossed(F.col(m), F.col(nxt))
        gap_aggs.append(F.round(F.avg(F.when(gap.between(0, cap), gap)), 0).cast("int")
                        .alias(f"gap_{i}"))
    # One global row of mean gaps, attached to every applicant as constants.
    gaps = raw.where(F.col("applied_date") >= F.lit(since)).agg(*gap_aggs)
    df = with_scalars(raw, gaps)
    df = df.withColumn(f"f_{MILESTONES[-1]}", F.col(MILESTONES[-1]))
    for i in range(len(pairs) - 1, -1, -1):
        m, nxt = pairs[i]
        df = df.withColumn(f"f_{m}", F.coalesce(
            F.col(m), F.timestamp_add("MINUTE", -F.col(f"gap_{i}"), F.col(f"f_{nxt}"))))
    backfilled = F.lit(False)
    for m in MILESTONES:
        backfilled = backfilled | (F.col(m).isNull() & F.col(f"f_{m}").isNotNull())
    return df.select("applicant_id", *[F.col(f"f_{m}").alias(m) for m in MILESTONES],
                     backfilled.alias("backfilled"))


def milestone_mean_gap_backfill(spark: SparkSession, root: str, *, since="2024-01-01",
                                tz: str = LOCAL_TZ, templates=None) -> DataFrame:
    """Fill a missing milestone as the next one minus the mean gap between the two.

    Mean gaps are whole minutes over applicants since ``since`` having both raw
    values, counting only gaps in ``[0, cap]``.
    """
    t = Tables(spark, root)
    raw = raw_milestones_frame(t.applicants, t.step_events, t.verification_events, t.shifts,
                               tz, templates)
    return mean_gap_backfill_frame(raw, to_date(since))


# ---------------------------------------------------------------------------
# quality flags


def with_duplicate_flags(applicants: DataFrame) -> DataFrame:
    """Add the earliest date each phone applied, applicants on it, and the duplicate flag."""
    phones = (applicants.where(F.col("phone").isNotNull()).groupBy("phone")
              .agg(F.min("applied_date").alias("first_applied_date"),
                   F.count(F.lit(1)).alias("phone_applicants")))
    return left_join_nullable(applicants, phones, "phone", "applicant_id").withColumn(
        "is_duplicate",
        F.coalesce(F.col("applied_date") > F.col("first_applied_date"), F.lit(False)))


def duplicate_flags_frame(applicants: DataFrame) -> DataFrame:
    """Per applicant: earliest date its phone applied, applicants on it, duplicate flag."""
    return with_duplicate_flags(applicants).select(
        "applicant_id", "phone", "first_applied_date", "phone_applicants", "is_duplicate")


def duplicate_applications(spark: SparkSession, root: str) -> DataFrame:
    """Flag applications whose phone already applied on an earlier date."""
    return duplicate_flags_frame(Tables(spark, root).applicants)


DEACTIVATED = ["deactivated_email", "deactivated_phone", "deactivated_licence", "deactivated_id"]
SHARED = ["shared_email_count", "shared_phone_count", "shared_licence_count", "shared_id_count"]


def risk_labels(threshold: int = 3) -> tuple[Column, Column]:
    """(basic, strict) good/bad labels over linkage columns joined to a row;
    no linkage row (all NULL) is good."""
    basic = F.lit(False)
    for c in DEACTIVATED:
        basic = basic | F.coalesce(F.col(c) == 1, F.lit(False))
    strict = basic
    for c in SHARED:
        strict = strict | F.coalesce(F.col(c) >= threshold, F.lit(False))
    return (F.when(basic, "bad").otherwise("good"), F.when(strict, "bad").otherwise("good"))


def risk_flags_frame(applicants: DataFrame, linkage: DataFrame, threshold: int = 3) -> DataFrame:
    j = applicants.select("applicant_id").join(linkage, "applicant_id", "left")
    basic, strict = risk_labels(threshold)
    return j.select("applicant_id", "continent", basic.alias("basic_risk"),
                    strict.alias("strict_risk"))


def applicant_risk_flags(spark: SparkSession, root: str, *, threshold: int = 3) -> DataFrame:
    """Good/bad risk label per applicant under a basic and a strict linkage rule."""
    t = Tables(spark, root)
    return risk_flags_frame(t.applicants, t.linkage, threshold)


def waitlist_flags_frame(applicants: DataFrame, step_events: DataFrame) -> DataFrame:
    wl = F.col("waitlist_step")
    per_link = (step_events.where(F.col("link").isNotNull() & wl.isNotNull())
                .groupBy("link")
                .agg(any_true(wl == WAITLIST_AFTER_VEHICLE).alias("waitlist_after_vehicle"),
                     any_true(wl == WAITLIST_BEFORE_BGC).alias("waitlist_before_bgc"),
                     any_true(~wl.isin(WAITLIST_AFTER_VEHICLE, WAITLIST_BEFORE_BGC))
                     .alias("waitlist_other")))
    j = applicants.select("applicant_id", "link").join(per_link, "link", "left")
    flags = ["waitlist_after_vehicle", "waitlist_before_bgc", "waitlist_other"]
    out = j.select("applicant_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags])
    return out.withColumn("any_waitlist", F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]))


def waitlist_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag applicants put on any waitlist step during onboarding."""
    t = Tables(spark, root)
    return waitlist_flags_frame(t.applicants, t.step_events)


# ---------------------------------------------------------------------------
# worker exposure and activity


def worker_activations(applicants: DataFrame, step_events: DataFrame) -> DataFrame:
    """(worker_id, activation, activation_week): each worker's earliest account
    activation (UTC) and the Monday of its date."""
    activations = (step_events.where((F.col("step") == "account_activated")
                                     & F.col("link").isNotNull())
                   .groupBy("link").agg(F.min("event_at").alias("activation")))
    return (applicants.where(F.col("worker_id").isNotNull()).select("worker_id", "link")
            .join(activations, "link")
            .groupBy("worker_id").agg(F.min("activation").alias("activation"))
            .withColumn("activation_week", week_start("activation")))


def busy_exposure_frame(applicants: DataFrame, step_events: DataFrame,
                        impressions: DataFrame, lifetime: bool = False) -> DataFrame:
    """Per worker: heat-map impressions from activation to the end of the
    activation week (or, with ``lifetime``, every impression from activation on)."""
    anchors = worker_activations(applicants, step_events).withColumn(
        "window_end", F.date_add("activation_week", 7).cast("timestamp_ntz"))
    imp = (impressions
           .select(F.trim(F.col("worker_id")).try_cast("bigint").alias("worker_id"), "event_at",
                   F.lower(F.trim(F.col("busyness"))).alias("busyness"))
           .where(F.col("worker_id").isNotNull() & F.col("busyness").isNotNull()))
    in_window = F.col("i.event_at") >= F.col("a.activation")
    if not lifetime:
        in_window = in_window & (F.col("i.event_at") < F.col("a.window_end"))
    j = imp.alias("i").join(
        anchors.alias("a"), (F.col("i.worker_id") == F.col("a.worker_id")) & in_window)
    is_busy = F.col("busyness").isin(BUSY_VALUES)
    agg = (j.groupBy(F.col("i.worker_id").alias("worker_id"), F.col("a.activation_week"))
           .agg(F.count(F.lit(1)).alias("total"),
                F.sum(is_busy.cast("long")).alias("busy"),
                first_by_time("busyness", "event_at").alias("first_busyness"),
                last_by_time("busyness", "event_at").alias("last_busyness")))
    return agg.select(
        "worker_id", "activation_week", "total", "busy",
        safe_div("busy", "total").alias("busy_rate"),
        "first_busyness", "last_busyness",
        (F.col("busy") > 0).alias("has_busy"),
        F.col("first_busyness").isin(BUSY_VALUES).alias("first_is_busy"),
        F.col("last_busyness").isin(BUSY_VALUES).alias("last_is_busy"))


def busy_exposure_summary(spark: SparkSession, root: str, *, lifetime: bool = False
                          ) -> DataFrame:
    """Per worker: demand heat-map impressions seen in the activation week
    (or over the whole time since activation with ``lifetime``)."""
    t = Tables(spark, root)
    return busy_exposure_frame(t.applicants, t.step_events, t.impressions, lifetime)


def weekly_worker_activity_frame(shifts: DataFrame, activation_weeks: DataFrame | None = None
                                 ) -> DataFrame:
    """Per worker and Monday week of check-in: shifts, offers, accepts and
    deliveries with rates and has-flags; with ``activation_weeks`` (worker_id,
    activation_week) only each worker's activation week is kept."""
    if activation_weeks is not None:
        shifts = (shifts.withColumn("week", week_start("check_in"))
                  .join(activation_weeks.select("worker_id", F.col("activation_week").alias("week")),
                        ["worker_id", "week"]).drop("week"))
    agg = (shifts.groupBy("worker_id", week_start("check_in").alias("week"))
           .agg(F.count(F.lit(1)).alias("shifts"),
                F.sum("assigns").cast("long").alias("assigns"),
                F.sum("accepts").cast("long").alias("accepts"),
                F.sum("deliveries").cast("long").alias("deliveries")))
    return agg.select(
        "worker_id", "week", "shifts", "assigns", "accepts", "deliveries",
        div0("accepts", "assigns").alias("accept_rate"),
        div0("deliveries", "accepts").alias("completion_rate"),
        (F.col("assigns") > 0).alias("has_assign"),
        (F.col("accepts") > 0).alias("has_accept"),
        (F.col("deliveries") > 0).alias("has_delivery"))


def weekly_worker_activity(spark: SparkSession, root: str, *,
                           activation_week_only: bool = False) -> DataFrame:
    """Per worker and Monday week: shifts, offers, accepts, deliveries and rates
    (optionally only the week each worker was activated)."""
    t = Tables(spark, root)
    weeks = (worker_activations(t.applicants, t.step_events).select("worker_id", "activation_week")
             if activation_week_only else None)
    return weekly_worker_activity_frame(t.shifts, weeks)


# ---------------------------------------------------------------------------
# weekly funnel and rates

FUNNEL_DIMENSIONS = ["market_id", "device_type", "basic_risk", "is_duplicate", "any_waitlist"]


def applicant_profile_frame(t: Tables, tz: str = LOCAL_TZ, templates=None,
                            risk_threshold: int = 3) -> DataFrame:
    """Backfilled milestones with duplicate, risk and waitlist flags, one row per applicant."""
    return profile_of_milestones(milestones_frame(t, tz, templates), t.applicants, t.linkage, risk_threshold)


def profile_of_milestones(m: DataFrame, phones: DataFrame, linkage: DataFrame, risk_threshold: int = 3
                          ) -> DataFrame:
    """Add the duplicate, risk and waitlist flags to milestone rows; ``phones`` holds every
    application's ``phone`` and ``applied_date``."""
    first = (phones.where(F.col("phone").isNotNull()).groupBy("phone")
             .agg(F.min("applied_date").alias("first_applied_date")))
    m = left_join_nullable(m, first, "phone", "applicant_id")
    # Linkage joins the milestone rows directly (it holds at most one row per
    # applicant), so the applicants are not read again for the risk label.
    m = (m.join(linkage.select("applicant_id", *DEACTIVATED), "applicant_id", "left")
         .withColumn("basic_risk", risk_labels(risk_threshold)[0]).drop(*DEACTIVATED))
    return m.withColumns({
        "is_duplicate": F.coalesce(F.col("applied_date") > F.col("first_applied_date"),
                                   F.lit(False)),
        "any_waitlist": F.col("waitlist_after_vehicle") | F.col("waitlist_before_bgc")
                        | F.col("waitlist_other"),
    })


def weekly_step_funnel_frame(profile: DataFrame, as_of: dt.date | None = None,
                             dims=FUNNEL_DIMENSIONS) -> DataFrame:
    week = week_start("applied_date")
    df = profile.withColumn("week", week)
    if as_of is not None:
        df = df.where(F.col("week") <= F.lit(as_of))
    counts = [F.sum((week_start(F.col(m)) == F.col("week")).cast("long")).alias(m)
              for m in MILESTONES]
    dims = list(dims)
    agg = (df.groupBy("week", *dims)
           .agg(F.count(F.lit(1)).alias("applicants"), *counts))
    return agg.select("week", *dims, "applicants",
                      *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MILESTONES])


def weekly_step_funnel(spark: SparkSession, root: str, *, as_of=None, tz: str = LOCAL_TZ,
                       templates=None, out: str | None = None) -> DataFrame:
    """Per application week and dimensions: applicants and how many reached each
    milestone within that same week (each milestone counted independently).
    Replaces the weekly funnel table at ``out`` (default: a new folder under the
    shared checkpoint folder) and returns the rows written."""
    t = Tables(spark, root)
    as_of = resolve_as_of(t.applicants, as_of)
    df = weekly_step_funnel_frame(applicant_profile_frame(t, tz, templates), as_of)
    return publish_table(df, out or scratch_path(spark, "weekly_step_funnel"))


def rate_metrics() -> list[tuple[str, str, str]]:
    """(metric, numerator, denominator) in report order."""
    out = [("applied_to_vehicle_submitted", "vehicle_submitted", "applicants")]
    chain = MILESTONES[MILESTONES.index("vehicle_submitted"):]
    out += [(f"{a}_to_{b}", b, a) for a, b in zip(chain[:-1], chain[1:])]
    out.append(("applied_to_first_shift", "first_shift_check_in", "applicants"))
    return out


def weekly_totals_frame(funnel: DataFrame, as_of: dt.date) -> DataFrame:
    """Non-waitlisted applicants summed over all dimensions, complete weeks only."""
    return (funnel.where(~F.col("any_waitlist") & (F.col("week") < week_start(F.lit(as_of))))
            .groupBy("week")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ["applicants"] + MILESTONES]))


def conversion_rates_frame(totals: DataFrame) -> DataFrame:
    """Long ``(week, metric)`` rates from weekly totals.

    Besides numerator, denominator and value each row carries ``upstream`` (the
    volume entering the step) and ``downstream`` (share of the step's output
    that reaches the final milestone), which the impact attribution needs; one
    pass over the totals feeds the whole report.
    """
    final = MILESTONES[-1]
    rows = []
    for name, num, den in rate_metrics():
        downstream = F.lit(1.0) if num == final else div0(F.col(final), F.col(num))
        rows.append(F.struct(F.lit(name).alias("metric"), F.col(num).alias("numerator"),
                             F.col(den).alias("denominator"),
                             div0(F.col(num), F.col(den)).alias("value"),
                             F.col(den).cast("double").alias("upstream"),
                             downstream.alias("downstream")))
    return totals.select("week", F.inline(F.array(*rows)))


RATE_COLUMNS = ["week", "metric", "numerator", "denominator", "value"]


def weekly_conversion_rates(spark: SparkSession, root: str, *, as_of=None, tz: str = LOCAL_TZ,
                            templates=None) -> DataFrame:
    """Pooled step-to-step and end-to-end conversion per application week, for
    non-waitlisted applicants; the week containing ``as_of`` is dropped."""
    t = Tables(spark, root)
    as_of = resolve_as_of(t.applicants, as_of)
    funnel = weekly_step_funnel_frame(applicant_profile_frame(t, tz, templates), as_of)
    return conversion_rates_frame(weekly_totals_frame(funnel, as_of)).select(*RATE_COLUMNS)


# ---------------------------------------------------------------------------
# cohort age: where a week's conversions come from

# Cohort-age labels of an applicant relative to a reporting week.
COHORT_AGES = ["applied_this_week", "applied_1_30d", "applied_31_180d", "applied_180d_plus",
               "applied_later", "unmapped"]


def cohort_age(applied: Column, converted: Column, week: Column) -> Column:
    """How long before the Monday ``week`` the applicant applied.

    This week, 1-30 days, 31-180 days or over 180 days before, or after the
    week ('applied_later'); applicants who converted (first delivery) before
    the week are 'unmapped'.
    """
    still_open = converted.isNull() | (converted >= week)
    return (F.when(~still_open, F.lit("unmapped"))
             .when(applied > F.date_add(week, 6), F.lit("applied_later"))
             .when(applied >= week, F.lit("applied_this_week"))
             .when(applied >= F.date_sub(week, 30), F.lit("applied_1_30d"))
             .when(applied >= F.date_sub(week, 180), F.lit("applied_31_180d"))
             .otherwise(F.lit("applied_180d_plus")))


def cohort_age_steps_frame(milestones: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Milestones reached per week, split by the applicants' cohort age that week.

    A milestone counts in the week its local date falls in, so an applicant
    only matters in the (at most nine) weeks of its own milestones: each row
    is exploded to those weeks instead of pairing every applicant with every
    calendar week.
    """
    weeks = F.array_distinct(F.array_compact(F.array(*[week_start(F.col(m)) for m in MILESTONES])))
    df = (milestones.select("applicant_id", "market_id", "applied_date", "first_job", *MILESTONES)
          .withColumn("week", F.explode(weeks)))
    if as_of is not None:
        df = df.where(F.col("week") <= F.lit(as_of))
    df = df.withColumn("cohort_age", cohort_age(F.col("applied_date"),
                                                F.col("first_job").cast("date"), F.col("week")))
    counts = [F.sum((week_start(F.col(m)) == F.col("week")).cast("long")).alias(m)
              for m in MILESTONES]
    agg = (df.groupBy("week", "cohort_age", "market_id")
           .agg(F.count(F.lit(1)).alias("active_applicants"), *counts))
    return agg.select("week", "cohort_age", "market_id", "active_applicants",
                      *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MILESTONES])


def cohort_age_steps(spark: SparkSession, root: str, *, as_of=None, tz: str = LOCAL_TZ,
                     templates=None) -> DataFrame:
    """Per week, cohort age and market: applicants with any milestone that week
    and how many reached each milestone in it, so a week's conversions can be
    traced to this week's applicants or to older ones."""
    t = Tables(spark, root)
    as_of = resolve_as_of(t.applicants, as_of)
    return cohort_age_steps_frame(milestones_frame(t, tz, templates), as_of)


# ---------------------------------------------------------------------------
# sub-step timeline, daily funnel, daily intake

# Identity-verification sub-events in the order they usually happen.
VERIFICATION_EVENT_TYPES = [
    "inquiry.created", "inquiry.started", "document.created", "document.submitted",
    "document.processed", "document.pending", "selfie.created", "selfie.submitted",
    "selfie.processed", "selfie.errored", "inquiry.completed", "inquiry.failed",
    "inquiry.expired", "inquiry.approved", "inquiry.declined",
]


def substep_timeline_frame(milestones: DataFrame, verification_events: DataFrame,
                           tz: str = LOCAL_TZ, templates=None) -> DataFrame:
    et = F.col("event_type")
    per_link = (verification_events
                .where(F.col("link").isNotNull() & template_filter(templates)
                       & et.isin(VERIFICATION_EVENT_TYPES))
                .groupBy("link")
                .agg(*[first_time("event_at", et == e).alias(e.replace(".", "_"))
                       for e in VERIFICATION_EVENT_TYPES]))
    gate = milestones.where(F.col("idv_rendered").isNotNull()).select(
        "applicant_id", "link", "idv_rendered")
    j = gate.join(per_link, "link", "left")
    return j.select("applicant_id", "idv_rendered",
                    *[to_local(F.col(e.replace(".", "_")), tz).alias(e.replace(".", "_"))
                      for e in VERIFICATION_EVENT_TYPES])


def verification_substep_frame(t: Tables, tz: str = LOCAL_TZ, templates=None) -> DataFrame:
    """The sub-step timeline from the tables: the verification log is aggregated
    once, for the approval milestone and the sub-event times together."""
    m = milestones_frame(t, tz, templates, substeps=True)
    return m.where(F.col("idv_rendered").isNotNull()).select(
        "applicant_id", "idv_rendered", *[substep_column(e) for e in VERIFICATION_EVENT_TYPES])


def verification_substep_timeline(spark: SparkSession, root: str, *, tz: str = LOCAL_TZ,
                                  templates=None, out: str | None = None) -> DataFrame:
    """First local time of each identity-verification sub-event, for applicants
    who reached the verification page.  Replaces the sub-step table at ``out``
    (default: a new folder under the shared checkpoint folder) and returns the
    rows written."""
    df = verification_substep_frame(Tables(spark, root), tz, templates)
    return publish_table(df, out or scratch_path(spark, "verification_substep_timeline"))


def verification_gate_frame(timeline: DataFrame, applicants: DataFrame) -> DataFrame:
    """Per Monday week of reaching the verification page and market: applicants
    at the gate, how many of them reached each sub-event (at any time), and the
    median whole minutes from the gate to completion and to approval (over
    applicants reaching them no earlier than the gate)."""
    events = [e.replace(".", "_") for e in VERIFICATION_EVENT_TYPES]
    t = timeline.join(applicants.select("applicant_id", "market_id"), "applicant_id")

    def median_minutes(event: str) -> Column:
        m = minutes_crossed(F.col("idv_rendered"), F.col(event))
        return F.percentile(F.when(m >= 0, m.cast("double")), 0.5)
    return (t.groupBy(week_start("idv_rendered").alias("week"), "market_id")
            .agg(F.count(F.lit(1)).alias("gate"),
                 *[F.count(e).alias(e) for e in events],
                 median_minutes("inquiry_completed").alias("median_minutes_to_completed"),
                 median_minutes("inquiry_approved").alias("median_minutes_to_approved")))


def verification_gate_funnel(spark: SparkSession, root: str, *, tz: str = LOCAL_TZ,
                             templates=None) -> DataFrame:
    """Weekly identity-check sub-step funnel per market, from the sub-step timeline."""
    t = Tables(spark, root)
    return verification_gate_frame(verification_substep_frame(t, tz, templates), t.applicants)


# (reported milestone, its predecessor) for the daily two-day-window funnel.
DAILY_STEPS = [("vehicle_submitted", "vehicle_rendered"), ("idv_submitted", "idv_rendered"),
               ("bgc_submitted", "bgc_rendered"), ("first_shift_check_in", "account_activated")]


def daily_step_funnel_frame(milestones: DataFrame) -> DataFrame:
    """Explode each applicant to the few days its milestones can count on, then sum.

    A milestone dated ``m`` can only count on day ``m - 1`` or ``m``, so each
    applicant contributes at most nine candidate days: no calendar cross join.
    """
    dates = {m: F.col(m).cast("date") for m, _ in DAILY_STEPS}
    dates.update({p: F.col(p).cast("date") for _, p in DAILY_STEPS})
    df = milestones.select("applicant_id", "market_id", "applied_date",
                           *[d.alias(f"d_{k}") for k, d in dates.items()])
    cands = [F.col("applied_date")]
    for m, _ in DAILY_STEPS:
        cands += [F.col(f"d_{m}"), F.date_sub(F.col(f"d_{m}"), 1)]
    df = df.withColumn("day", F.explode(F.array_distinct(F.array_compact(F.array(*cands)))))

    def in_window(c: str) -> Column:
        return F.col(c).between(F.col("day"), F.date_add(F.col("day"), 1))

    flags = {"applied": F.col("applied_date") == F.col("day")}
    for m, p in DAILY_STEPS:
        flags[m] = in_window(f"d_{m}") & in_window(f"d_{p}")
    agg = (df.groupBy("day", "market_id")
           .agg(*[F.sum(F.coalesce(f, F.lit(False)).cast("long")).alias(k)
                  for k, f in flags.items()]))
    any_count = F.lit(False)
    for k in flags:
        any_count = any_count | (F.col(k) > 0)
    return agg.where(any_count).select(
        "day", "market_id", *flags.keys(),
        div0("first_shift_check_in", "applied").alias("rate_first_shift_check_in"))


def daily_step_funnel(spark: SparkSession, root: str, *, tz: str = LOCAL_TZ,
                      templates=None) -> DataFrame:
    """Per local day and market: applicants reaching a milestone on that day or
    the next, with its predecessor in the same two-day window."""
    return daily_step_funnel_frame(milestones_frame(Tables(spark, root), tz, templates))


# Steps of the daily rates in order, and those that must fall on the day itself.
DAILY_CHAIN = ["applied"] + MILESTONES[:-1] + ["first_job"]
ON_THE_DAY = ["idv_rendered", "first_job"]


def daily_rate_metrics() -> list[tuple[str, str]]:
    """(earlier step, later step) of each daily rate."""
    steps = DAILY_CHAIN[:DAILY_CHAIN.index("account_activated")]
    return list(zip(steps[:-1], steps[1:])) + [("applied", "account_activated"), ("applied", "first_job")]


def daily_conversion_frame(milestones: DataFrame) -> DataFrame:
    """Daily rates over backfilled milestones with their waitlist flags.

    A step counts on a day if it and the step before it fall on that day or the next.
    Each applicant therefore counts on the step's own day and the day before, at most.
    """
    open_door = ~(F.col("waitlist_after_vehicle") | F.col("waitlist_before_bgc") | F.col("waitlist_other"))
    dates = {step: F.col("applied_date" if step == "applied" else step).cast("date") for step in DAILY_CHAIN}
    counted = []
    for before, step in zip([None] + DAILY_CHAIN[:-1], DAILY_CHAIN):
        for ahead in (0,) if step in ON_THE_DAY else (0, 1):
            day = F.date_sub(dates[step], ahead)
            counts = day.isNotNull() if before is None else dates[before].between(day, F.date_add(day, 1))
            counted.append(F.when(counts, F.struct(day.alias("day"), F.lit(step).alias("step"))))
    steps = milestones.where(open_door).select(F.inline(F.array_compact(F.array(*counted))))
    counts = steps.groupBy("day").agg(*[F.count_if(F.col("step") == s).alias(s) for s in DAILY_CHAIN])
    return counts.select("day", F.inline(F.array(*[
        F.struct(F.lit(f"{a}_to_{b}").alias("metric"), F.col(b).alias("numerator"), F.col(a).alias("denominator"))
        for a, b in daily_rate_metrics()])))


def daily_conversion_rates(spark: SparkSession, root: str, *, tz: str = LOCAL_TZ,
                           templates=None) -> DataFrame:
    """Pooled step-to-step and end-to-end conversion per day for applicants without a
    waitlist, for every day from the first to the last application."""
    t = Tables(spark, root)
    rates = daily_conversion_frame(milestones_frame(t, tz, templates))
    span = t.applicants.agg(F.min("applied_date").alias("first"), F.max("applied_date").alias("last"))
    metrics = F.array(*[F.lit(f"{a}_to_{b}") for a, b in daily_rate_metrics()])
    grid = (date_spine(span.where("first is not null"), "first", "last", "day")
            .select(F.col("period").alias("day"), F.explode(metrics).alias("metric")))
    zero = F.lit(0).cast("long")
    return (grid.join(rates, ["day", "metric"], "left")
            .select("day", "metric", F.coalesce("numerator", zero).alias("numerator"),
                    F.coalesce("denominator", zero).alias("denominator"))
            .withColumn("value", div0("numerator", "denominator")))


def daily_intake_frame(applicants: DataFrame, start: dt.date, end: dt.date,
                       tz: str = LOCAL_TZ) -> DataFrame:
    # Coarse UTC bounds (a day of slack each side) let the scan skip row groups;
    # the exact test is on the local date.
    lo = dt.datetime.combine(start - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=2), dt.time())
    day = to_local("applied_at", tz).cast("date")
    days = (applicants
            .where((F.col("applied_at") >= F.lit(lo).cast("timestamp_ntz"))
                   & (F.col("applied_at") < F.lit(hi).cast("timestamp_ntz")))
            .withColumn("day", day)
            .where(F.col("day").between(F.lit(start), F.lit(end)))
            .groupBy("day").agg(F.countDistinct("applicant_id").alias("applicants")))
    # At most one row per day of the range: the whole-range windows below are
    # over a handful of rows, not over applicants.
    everything = Window.partitionBy(F.lit(1))
    running = Window.partitionBy(F.lit(1)).orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    return days.select(
        "day", F.date_format("day", "E").alias("day_name"), "applicants",
        F.sum("applicants").over(running).alias("running_total"),
        (F.col("applicants") - F.avg("applicants").over(everything)).alias("gap_to_mean"),
        (F.col("applicants") == F.max("applicants").over(everything)).alias("is_best"),
        (F.col("applicants") == F.min("applicants").over(everything)).alias("is_worst"))


def daily_intake(spark: SparkSession, root: str, *, start=None, end=None, as_of=None,
                 tz: str = LOCAL_TZ) -> DataFrame:
    """Distinct applicants per local day of a date range (default: the Monday-to-
    Sunday week before ``as_of``), with running total and gap to the mean."""
    t = Tables(spark, root)
    if start is None or end is None:
        a = resolve_as_of(t.applicants, as_of)
        monday = a - dt.timedelta(days=a.weekday())
        start, end = monday - dt.timedelta(days=7), monday - dt.timedelta(days=1)
    return daily_intake_frame(t.applicants, to_date(start), to_date(end), tz)
