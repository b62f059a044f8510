"""Plan shape checks: no pair-producing joins, one scan of each event log."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from onramp.plans import cohorts, experiments, funnel, geometry, regions, regression, shifts
from onramp.sources.tables import SCHEMAS, Tables

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: funnel.applicant_milestones_frame(t),
    lambda t: funnel.weekly_step_funnel_frame(funnel.applicant_profile_frame(t)),
    lambda t: funnel.daily_step_funnel_frame(funnel.milestones_frame(t)),
    lambda t: funnel.cohort_age_steps_frame(funnel.milestones_frame(t)),
    lambda t: funnel.verification_substep_frame(t),
    lambda t: funnel.busy_exposure_frame(t.applicants, t.step_events, t.impressions),
    lambda t: geometry.store_candidates(t.stores, geometry.market_cells(t.markets)),
    lambda t: cohorts.engagement_frame(t.shifts),
    lambda t: cohorts.quarterly_history_frame(t),
    lambda t: regions.cumulative_growth_frame(t.applicants),
    lambda t: regression.market_month_panel_frame(t),
    lambda t: experiments.experiment_panel_frame(t),
    lambda t: shifts.shift_outcome_funnel_frame(t.shifts, t.assignments, t.deliveries, t.stores),
], ids=["milestones", "weekly_funnel", "daily_funnel", "cohort_age", "substeps", "exposure",
        "stores_within", "engagement", "quarterly", "cumulative_growth", "panel", "experiment",
        "shift_outcomes"])
def test_no_pair_producing_joins(spark, small, build):
    plan = _plan(build(Tables(spark, small)))
    assert not [j for j in PAIR_JOINS if j in plan]


def test_milestones_scan_each_event_log_once(spark, small):
    plan = _plan(funnel.applicant_milestones_frame(Tables(spark, small)))
    for table in ("step_events", "verification_events"):
        assert len(re.findall(rf"/{table}\.parquet", plan)) == 1, table


def test_cost_curve_job_reads_no_large_table_again(spark, small):
    from onramp.plans import curves
    for build in (curves.global_cost_curve_frame, curves.plan_evaluation_frame):
        plan = _plan(build(Tables(spark, small)))
        # Each was reduced to a few rows per market and week, and written, before.
        assert not re.search(r"/(applicants|spend|deliveries)\.parquet", plan)


def test_date_windows_reach_the_parquet_scan(spark, small):
    from onramp.plans import shifts as shift_plans
    t = Tables(spark, small)
    intake = _plan(funnel.daily_intake_frame(t.applicants, dt.date(2024, 3, 4), dt.date(2024, 3, 10)))
    assert re.search(r"PushedFilters: \[[^\]]*applied_at", intake)
    recent = _plan(shift_plans.segment_summary_frame(t.shifts, t.assignments, dt.date(2024, 6, 3)))
    assert re.search(r"PushedFilters: \[[^\]]*check_in", recent)


def test_shift_outcomes_shuffle_whole_offers_once(spark, small):
    t = Tables(spark, small)
    joins = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(joins)
    spark.conf.set(joins, "-1")  # as with tables too large to broadcast
    try:
        df = shifts.shift_outcome_funnel_frame(t.shifts, t.assignments, t.deliveries, t.stores)
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set(joins, usual)
    exchanged = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len([columns for columns in exchanged if "created_at#" in columns]) == 1


def test_shift_outcomes_of_repeated_and_missing_rows(spark):
    at = dt.datetime(2024, 5, 1, 12)
    offers = [(1, 7, 10, at, at, None, None), (1, 7, 10, at, at, None, None),  # the same row twice
              (1, 7, 10, at, at, at, " Late "), (1, 7, 11, at, at, None, None),
              (1, 7, None, at, at, at, None), (1, 7, 12, at, None, at, "late"),
              (2, 7, 13, at, at, None, None), (2, 7, 14, at, at, None, None),
              (3, 7, 15, at, at, None, None), (3, 7, None, at, at, None, None),
              (4, 7, None, at, None, None, None), (None, 7, 10, at, at, None, None)]
    done = [(10, 1, at, True, 500), (10, 1, at, True, 500), (11, 2, at, True, 250), (11, 2, at, True, 250),
            (12, 1, at, True, 900), (13, 3, at, True, None), (14, None, at, True, 100),
            (15, 1, None, True, 100), (15, 1, at, False, 100), (15, 1, at, None, 100), (None, 1, at, True, 100)]
    stores = [(1, "Café", False), (1, "Café", False), (2, "Test", True), (3, "Bar", None)]
    df = shifts.shift_outcome_funnel_frame(
        spark.createDataFrame([(i, 7, 3000, 7200) for i in (1, 2, 3, 4, 5, 5, None)],
                              "shift_id long, worker_id long, pay_cents long, shift_seconds long"),
        spark.createDataFrame(offers, SCHEMAS["assignments"]),
        spark.createDataFrame(done, "delivery_id long, store_id long, delivered_at timestamp_ntz, "
                                    "is_valid boolean, subtotal_cents long"),
        spark.createDataFrame(stores, "store_id long, name string, is_test boolean"))
    got = sorted(tuple(r)[2:9] for r in df.collect() if r.shift_id in (1, 2, 3, 4))
    assert got == [(1, 0, 0, "no_acceptance", [], 0.0, []), (2, 2, 0, "no_completion", [], 0.0, []),
                   (2, 2, 2, "completed", [], 0.0, ["Bar"]),  # one amount is unknown
                   (5, 4, 2, "completed", ["late"], 7.5, ["Café"])]
    rest = [tuple(r)[2:] for r in df.collect() if r.shift_id not in (1, 2, 3, 4)]
    assert rest == 3 * [(0, 0, 0, "no_assignment", [], 0.0, [], 15.0)]


def test_shift_outcomes_count_a_delivery_id_once(spark):
    at = dt.datetime(2024, 5, 1, 12)
    row = shifts.shift_outcome_funnel_frame(
        spark.createDataFrame([(1, 7, None, 0)],
                              "shift_id long, worker_id long, pay_cents long, shift_seconds long"),
        spark.createDataFrame([(1, 7, 10, at, at, None, None)], SCHEMAS["assignments"]),
        spark.createDataFrame([(10, 1, at, True, 500), (10, 1, at, True, 700)],
                              "delivery_id long, store_id long, delivered_at timestamp_ntz, "
                              "is_valid boolean, subtotal_cents long"),
        spark.createDataFrame([(1, "Bar", False)], "store_id long, name string, is_test boolean")).first()
    assert row.completed == 1 and row.order_value in (5.0, 7.0) and row.hourly_pay is None
