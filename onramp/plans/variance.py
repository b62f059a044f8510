"""Variance report on weekly conversion rates: changes, decline streaks, impact, alerts.

Input is the long ``(week, metric, value)`` table of pooled weekly rates.  It
holds one row per metric and complete week - a few hundred rows however large
the event logs grow - so the per-metric windows here are cheap; all the heavy
lifting happened in the funnel aggregate that produced the rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import LOCAL_TZ, div0, safe_div, week_start
from onramp.operators.relational import streak_columns
from onramp.plans import funnel
from onramp.plans.calendar import us_federal_holidays
from onramp.sources.sinks import materialize, read_current, replace_table, scratch_path
from onramp.sources.tables import Tables

# Final conversions one week's drop may cost before it is material, overall.
OVERALL_LIMIT = 1500.0
# The same per metric, for the step each rate measures.
STEP_LIMITS = {
    "applied_to_vehicle_submitted": 600.0,
    "vehicle_submitted_to_idv_rendered": 350.0,
    "idv_rendered_to_idv_submitted": 350.0,
    "idv_submitted_to_idv_approved": 550.0,
    "idv_approved_to_bgc_rendered": 400.0,
    "bgc_rendered_to_bgc_submitted": 400.0,
    "bgc_submitted_to_account_activated": 800.0,
    "account_activated_to_first_shift_check_in": 650.0,
    "applied_to_first_shift": 1500.0,
}
# Losses that several steps may cause together: both halves of the way from the vehicle to the
# identity check and from there to the background check, and all steps up to activation.
JOINT_LIMITS = [
    (("vehicle_submitted_to_idv_rendered", "idv_rendered_to_idv_submitted"), 350.0),
    (("idv_approved_to_bgc_rendered", "bgc_rendered_to_bgc_submitted"), 400.0),
    (("applied_to_vehicle_submitted", "vehicle_submitted_to_idv_rendered", "idv_rendered_to_idv_submitted",
      "idv_submitted_to_idv_approved", "idv_approved_to_bgc_rendered", "bgc_rendered_to_bgc_submitted",
      "bgc_submitted_to_account_activated"), 1200.0),
]
MAX_STREAK = 4


VARIANCE_COLUMNS = ["week", "metric", "value", "prev_value", "wow_abs", "wow_rel",
                    "prev_month_mean", "mom_abs", "mom_rel", "wow_decline", "mom_decline"]


def rate_variances_frame(rates: DataFrame, keep=("upstream", "downstream")) -> DataFrame:
    by_week = Window.partitionBy("metric").orderBy("week")
    df = (rates.select("week", "metric", "value", *keep)
          .withColumn("prev_value", F.lag("value").over(by_week))
          .withColumn("month", F.trunc("week", "month")))
    monthly = (df.groupBy("metric", "month").agg(F.avg("value").alias("prev_month_mean"))
               .withColumn("month", F.add_months("month", 1)))
    df = df.join(monthly, ["metric", "month"], "left")
    df = df.withColumns({
        "wow_abs": F.col("value") - F.col("prev_value"),
        "mom_abs": F.col("value") - F.col("prev_month_mean"),
    })
    return df.select(
        "week", "metric", "value", "prev_value", "wow_abs",
        div0("wow_abs", "prev_value").alias("wow_rel"),
        "prev_month_mean", "mom_abs",
        div0("mom_abs", "prev_month_mean").alias("mom_rel"),
        F.coalesce(F.col("wow_abs") < 0, F.lit(False)).alias("wow_decline"),
        F.coalesce(F.col("mom_abs") < 0, F.lit(False)).alias("mom_decline"), *keep)


def decline_streaks_frame(variances: DataFrame) -> DataFrame:
    """Gaps and islands: each non-declining week opens a group; the streak is the
    row's position in its group and the base is the group's first value."""
    df = streak_columns(variances, "wow_decline", ["metric"], "week", "value")
    df = df.withColumn("fall", F.when(F.col("streak") > 0, F.col("value") - F.col("base"))
                       .otherwise(F.lit(0.0)))
    return df.withColumn("fall_rel", safe_div("fall", "base"))


def impact_attribution_frame(streaks: DataFrame,
                             limits: dict[str, float] = STEP_LIMITS) -> DataFrame:
    """Rate change x upstream volume x downstream conversion = final conversions.

    Three baselines: last week (``wow``), the start of the decline streak
    (``streak``) and last month's mean (``mom``).  ``tolerable_abs`` is the rate
    change that would cost the step's limit in final conversions.
    ``streak_impact`` is the running sum of the streak impact within the
    streak; it is itself a sum of cumulative values, kept for comparability
    with existing alert thresholds next to the plain ``impact_streak``.
    """
    lim = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    df = streaks
    scale = F.col("upstream") * F.col("downstream")
    df = df.withColumns({
        "impact_wow": F.col("wow_abs") * scale,
        "impact_streak": F.col("fall") * scale,
        "impact_mom": F.col("mom_abs") * scale,
        "step_limit": F.try_element_at(lim, F.col("metric")),
    })
    df = df.withColumns({
        "tolerable_abs": safe_div(F.col("step_limit"), scale),
    })
    df = df.withColumn("tolerable_rel", div0("tolerable_abs", "prev_value"))
    in_streak = Window.partitionBy("metric", "streak_group").orderBy("week").rowsBetween(
        Window.unboundedPreceding, 0)
    return df.withColumn("streak_impact", F.sum("impact_streak").over(in_streak))


IMPACT_COLUMNS = ["week", "metric", "value", "prev_value", "wow_abs", "fall", "mom_abs",
                  "streak", "upstream", "downstream", "impact_wow", "impact_streak",
                  "impact_mom", "streak_impact", "step_limit", "tolerable_abs", "tolerable_rel"]


def _passes(impact: Column, limit: Column) -> Column:
    """A check passes unless the impact is below minus the limit (NULL passes)."""
    return F.coalesce(~(impact < -limit), F.lit(True))


def _steps_pass(impact: str, joint_limits) -> Column:
    """A step passes within its own limit, and if the steps that share a limit keep it together."""
    passes = _passes(F.col(impact), F.col("step_limit"))
    for steps, limit in joint_limits:
        concerned = F.col("metric").isin(*steps)
        total = F.sum(F.when(concerned, F.col(impact))).over(Window.partitionBy("week"))
        passes = passes & (~concerned | _passes(total, F.lit(limit)))
    return passes


def variance_alerts_frame(impact: DataFrame, holidays: DataFrame,
                          overall_limit: float = OVERALL_LIMIT,
                          max_streak: int = MAX_STREAK, joint_limits=JOINT_LIMITS) -> DataFrame:
    names = (holidays.withColumn("week", week_start("holiday_date"))
             .groupBy("week")
             .agg(F.array_join(F.array_sort(F.collect_set("holiday_name")), ", ")
                  .alias("holiday")))
    overall = F.lit(float(overall_limit))
    df = impact.join(F.broadcast(names), "week", "left").withColumns({
        "wow_ok": _passes(F.col("impact_wow"), overall),
        "streak_ok": _passes(F.col("streak_impact"), overall),
        "mom_ok": _passes(F.col("impact_mom"), overall),
        "step_wow_ok": _steps_pass("impact_wow", joint_limits),
        "step_streak_ok": _steps_pass("streak_impact", joint_limits),
        "step_mom_ok": _steps_pass("impact_mom", joint_limits),
        "streak_length_ok": F.col("streak") <= max_streak,
        "holiday": F.coalesce(F.col("holiday"), F.lit("Not a Holiday")),
    })
    checks = ["wow_ok", "streak_ok", "mom_ok", "step_wow_ok", "step_streak_ok", "step_mom_ok",
              "streak_length_ok"]
    alert = F.lit(False)
    for c in checks:
        alert = alert | ~F.col(c)
    return df.withColumn("alert", alert).select(
        "week", "metric", "value", "impact_wow", "streak_impact", "impact_mom", "streak",
        *checks, "holiday", "alert")


class Report:
    """The chain rates -> variances -> streaks -> impact -> alerts, built once.

    Built either from the source tables (``Report.from_tables``) or from an
    already written weekly funnel table (``Report(funnel_rows, as_of)``), which
    is how the daily job's second step reads the first step's output.
    """

    def __init__(self, funnel_rows: DataFrame, as_of, limits: dict[str, float] = STEP_LIMITS):
        self.as_of = as_of
        # A few rows per week; materialised once so the report's several
        # branches do not each re-run the funnel plan behind them.
        self.totals = materialize(funnel.weekly_totals_frame(funnel_rows, as_of))
        self.rates = funnel.conversion_rates_frame(self.totals)
        self.variances = rate_variances_frame(self.rates)
        self.streaks = decline_streaks_frame(self.variances)
        self.impact = impact_attribution_frame(self.streaks, limits)

    @classmethod
    def from_tables(cls, t: Tables, as_of=None, tz: str = LOCAL_TZ, templates=None,
                    limits: dict[str, float] = STEP_LIMITS) -> "Report":
        as_of = funnel.resolve_as_of(t.applicants, as_of)
        profile = funnel.applicant_profile_frame(t, tz, templates)
        return cls(funnel.weekly_step_funnel_frame(profile, as_of), as_of, limits)

    def holidays(self) -> DataFrame:
        years = self.rates.select(F.year("week").alias("year")).distinct()
        return us_federal_holidays(years)

    def alerts(self, overall_limit: float = OVERALL_LIMIT) -> DataFrame:
        return variance_alerts_frame(self.impact, self.holidays(), overall_limit)


def rate_variances(spark: SparkSession, root: str, *, as_of=None) -> DataFrame:
    """Each weekly conversion metric against last week and last month's mean."""
    return Report.from_tables(Tables(spark, root), as_of).variances.select(*VARIANCE_COLUMNS)


def decline_streaks(spark: SparkSession, root: str, *, as_of=None) -> DataFrame:
    """Consecutive falling weeks per metric and the fall since the streak began."""
    return Report.from_tables(Tables(spark, root), as_of).streaks.select(
        "week", "metric", "value", "streak", "fall", "fall_rel")


def impact_attribution(spark: SparkSession, root: str, *, as_of=None) -> DataFrame:
    """Each rate change translated into final conversions gained or lost."""
    return Report.from_tables(Tables(spark, root), as_of).impact.select(*IMPACT_COLUMNS)


def variance_alerts(spark: SparkSession, root: str, *, as_of=None,
                    overall_limit: float = OVERALL_LIMIT) -> DataFrame:
    """Material conversion drops by overall and per-step limits, streak length and holidays."""
    return Report.from_tables(Tables(spark, root), as_of).alerts(overall_limit)


REPORT_COLUMNS = ["week", "metric", "value", "prev_value", "wow_abs", "wow_rel",
                  "prev_month_mean", "mom_abs", "mom_rel", "wow_decline", "mom_decline",
                  "streak", "fall", "fall_rel", "impact_wow", "impact_streak", "impact_mom",
                  "streak_impact", "tolerable_abs", "tolerable_rel"]


def report_frame(report: Report) -> DataFrame:
    alerts = report.alerts().select("week", "metric", "wow_ok", "streak_ok", "mom_ok",
                                    "step_wow_ok", "step_streak_ok", "step_mom_ok",
                                    "streak_length_ok", "holiday", "alert")
    df = report.impact.join(alerts, ["week", "metric"], "left")
    return df.select(F.current_timestamp().cast("timestamp_ntz").alias("last_updated_at"),
                     *REPORT_COLUMNS, "wow_ok", "streak_ok", "mom_ok", "step_wow_ok",
                     "step_streak_ok", "step_mom_ok", "streak_length_ok", "holiday", "alert")


def funnel_variance_report(spark: SparkSession, root: str, *, as_of=None, funnel_table: str | None = None,
                           out: str | None = None) -> DataFrame:
    """The whole report table: rates, variances, streaks, impact and alerts per
    (week, metric), stamped with the time it was built.  Replaces the table at
    ``out`` (by default under the shared folder) and returns its rows.

    With ``funnel_table`` it starts from the weekly funnel published there instead of
    building the funnel from the event logs.
    """
    t = Tables(spark, root)
    if funnel_table is None:
        report = Report.from_tables(t, as_of)
    else:
        report = Report(read_current(spark, funnel_table), funnel.resolve_as_of(t.applicants, as_of))
    out = out or scratch_path(spark, "funnel_variance_report")
    replace_table(report_frame(report), out)
    return read_current(spark, out)
