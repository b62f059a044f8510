"""Hand-worked cases for the variance report's impact and alert stages and the
scenario calibration."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onramp.plans import cohorts, variance

D = dt.date


def _streaks(spark):
    # One metric over four weeks: a two-week decline, then a recovery.
    rows = [(D(2024, 3, 4), "idv_submitted_to_idv_approved", 0.50, None, None, 0.0, None, 0, 1, 100.0, 0.4),
            (D(2024, 3, 11), "idv_submitted_to_idv_approved", 0.45, 0.50, -0.05, -0.05, -0.02, 1, 1, 100.0, 0.4),
            (D(2024, 3, 18), "idv_submitted_to_idv_approved", 0.40, 0.45, -0.05, -0.10, -0.07, 2, 1, 100.0, 0.4),
            (D(2024, 3, 25), "idv_submitted_to_idv_approved", 0.55, 0.40, 0.15, 0.0, 0.08, 0, 2, 100.0, 0.4)]
    return spark.createDataFrame(
        rows, "week date, metric string, value double, prev_value double, wow_abs double, "
              "fall double, mom_abs double, streak int, streak_group int, upstream double, "
              "downstream double")


def test_impact_attribution_scales_changes_to_final_conversions(spark):
    out = {r.week: r for r in variance.impact_attribution_frame(_streaks(spark)).collect()}
    r = out[D(2024, 3, 18)]
    assert r.impact_wow == pytest.approx(-0.05 * 100 * 0.4)
    assert r.impact_streak == pytest.approx(-0.10 * 100 * 0.4)
    assert r.impact_mom == pytest.approx(-0.07 * 100 * 0.4)
    # Running sum of the streak impact within the streak: -2 then -4.
    assert out[D(2024, 3, 11)].streak_impact == pytest.approx(-2.0)
    assert r.streak_impact == pytest.approx(-6.0)
    limit = variance.STEP_LIMITS["idv_submitted_to_idv_approved"]
    assert r.tolerable_abs == pytest.approx(limit / 40.0)
    assert r.tolerable_rel == pytest.approx(limit / 40.0 / 0.45)
    assert out[D(2024, 3, 4)].impact_wow is None


def test_alerts_fire_on_limits_streaks_and_label_holidays(spark):
    impact = variance.impact_attribution_frame(_streaks(spark), {"idv_submitted_to_idv_approved": 3.0})
    holidays = spark.createDataFrame([(D(2024, 3, 20), "Made-up Day")],
                                     "holiday_date date, holiday_name string")
    out = {r.week: r for r in variance.variance_alerts_frame(impact, holidays, overall_limit=5.0,
                                                             max_streak=1).collect()}
    first, second, third, fourth = (out[D(2024, 3, d)] for d in (4, 11, 18, 25))
    assert not first.alert and first.wow_ok            # NULL impact passes
    assert second.step_wow_ok and second.alert is False
    assert not third.step_streak_ok and not third.streak_ok and not third.streak_length_ok
    assert third.alert and third.holiday == "Made-up Day"
    assert not fourth.alert and fourth.holiday == "Not a Holiday"


def test_blend_calibration_rescales_and_applies_the_flat_factor(spark):
    rollup = spark.createDataFrame(
        [(1, "low", 100.0, 10.0, 5.0, 20.0, 200.0), (2, "low", 300.0, 20.0, 8.0, 40.0, 400.0),
         (1, "high", 200.0, 15.0, 6.0, 30.0, 300.0), (2, "high", 600.0, 30.0, 10.0, 60.0, 600.0),
         (0, "low", 400.0, 60.0, 0.0, 0.0, 0.0), (0, "high", 800.0, 90.0, 0.0, 0.0, 0.0)],
        "market_id int, scenario string, spend double, applicants double, new_workers double, "
        "wad double, hours double")
    actual = spark.createDataFrame([(30.0,)], "actual double")
    out = {r.scenario: r for r in
           cohorts.blend_calibration_frame(rollup, actual, cap=1e9).collect()}
    low = out["low"]
    # Spend-weighted blend of the two markets, then spend rescaled to the pooled volume.
    blend_spend = (100 * 100 + 300 * 300) / 400.0
    blend_apps = (10 * 100 + 20 * 300) / 400.0
    assert low.spend == pytest.approx(blend_spend)
    assert low.spend_scaled == pytest.approx(blend_spend * 60.0 / blend_apps)
    # Flat factor: actual weekly applicants over the lowest-spend pooled forecast.
    assert low.applicants == pytest.approx(low.spend_scaled * blend_apps / blend_spend * 30.0 / 60.0)
    assert low.m_new_workers is None and out["high"].m_new_workers is not None


def test_blend_calibration_keeps_markets_by_default(spark, small):
    assert cohorts.blend_calibration(spark, small).count() > 0


def test_plans_count_the_incrementality_factor_once(spark, small):
    from onramp.plans import curves
    for row in curves.plan_evaluation(spark, small).where("cpa > 0").collect():
        assert row["incremental_applicants"] == pytest.approx(row["spend"] / row["cpa"])
        assert row["applicants"] == pytest.approx(row["incremental_applicants"] / cohorts.INCREMENTALITY)
    for row in curves.global_cost_curve(spark, small, points=5).where("cpa > 0").collect():
        assert row["incremental_applicants"] == pytest.approx(row["spend"] / row["cpa"])


def test_variance_report_replaces_its_table(spark, small, scratch):
    from onramp.plans import variance
    from onramp.sources.sinks import published
    for runs in (1, 2):
        assert variance.funnel_variance_report(spark, small, out=f"{scratch}/report").count() > 0
        assert len(published(spark, f"{scratch}/report")) == runs


def test_shifts_keep_their_length_when_clocks_change(spark):
    from onramp.plans import regions
    shifts = spark.createDataFrame(
        [("2025-03-09 09:15:00", "2025-03-09 11:15:00"), ("2024-11-03 07:30:00", "2024-11-03 11:30:00"),
         ("2024-11-03 08:10:00", "2024-11-03 08:55:00")], "check_in string, check_out string").selectExpr(
        "cast(check_in as timestamp_ntz) check_in", "cast(check_out as timestamp_ntz) check_out")
    none = spark.createDataFrame([], "is_valid boolean, created_at timestamp_ntz")
    rows = regions.hourly_supply_frame(shifts, none).collect()
    assert sum(r["online_hours"] for r in rows) == pytest.approx(2 + 4 + 0.75)


def test_market_blend_weighs_kept_markets_by_spend(spark):
    # Dropped: market 3 pays 121 per true hour, 4 and 5 have a negative increment.
    marginal = spark.createDataFrame(
        [("low", 1, 100.0, 5.0, 500.0, 1.0, None), ("low", 2, 300.0, None, 20.0, 2.0, 144.0),
         ("low", 3, 50.0, 5.0, 13.0, 1.0, 145.2), ("low", 4, 50.0, 5.0, -1.0, 1.0, 1.0),
         ("low", 5, 50.0, -5.0, 1.0, 1.0, 1.0), ("low", 0, 500.0, 5.0, 15.0, 1.0, 1.0),
         ("first", 1, 50.0, None, None, None, None)],
        "scenario string, market_id int, spend double, m_applicants double, m_new_workers double, "
        "m_wad double, m_hours double")
    rows = {r.scenario: tuple(r)[1:] for r in cohorts.market_blend_frame(marginal, cap=120.0).collect()}
    assert rows == {"low": (2, 140.0, 1.75, 108.0), "first": (1, None, None, None)}


def test_steps_that_share_a_limit_keep_it_together(spark):
    first, second = "vehicle_submitted_to_idv_rendered", "idv_rendered_to_idv_submitted"
    rows = [(D(2024, 3, 4), first, -200.0), (D(2024, 3, 4), second, -160.0), (D(2024, 3, 4), "applied_to_first_shift", -10.0),
            (D(2024, 3, 11), first, -200.0), (D(2024, 3, 11), second, -140.0)]
    impact = spark.createDataFrame([(w, m, 0.5, i, i, None, 1, 350.0) for w, m, i in rows],
                                   "week date, metric string, value double, impact_wow double, streak_impact double, "
                                   "impact_mom double, streak int, step_limit double")
    none = spark.createDataFrame([], "holiday_date date, holiday_name string")
    got = {(r.week.day, r.metric): (r.step_wow_ok, r.step_mom_ok)
           for r in variance.variance_alerts_frame(impact, none).collect()}
    assert got == {(4, first): (False, True), (4, second): (False, True), (4, "applied_to_first_shift"): (True, True),
                   (11, first): (True, True), (11, second): (True, True)}


def test_report_from_the_published_funnel_equals_the_whole_build(spark, small, scratch):
    from onramp.plans import funnel
    funnel.weekly_step_funnel(spark, small, out=f"{scratch}/funnel")
    whole = variance.funnel_variance_report(spark, small).drop("last_updated_at")
    short = variance.funnel_variance_report(spark, small, funnel_table=f"{scratch}/funnel").drop("last_updated_at")
    assert whole.count() > 0 and whole.exceptAll(short).count() == 0 and short.exceptAll(whole).count() == 0


def test_forecast_is_read_between_its_scenarios(spark):
    from onramp.plans import curves
    df = spark.createDataFrame([(x, [(10.0, 2.0), (20.0, 6.0)]) for x in (5.0, 10.0, 15.0, 20.0, 25.0)] + [(1.0, None)],
                               "x double, f array<struct<spend:double,new_workers:double>>")
    got = [r[0] for r in df.select(curves.forecast_at(F.col("f"), F.col("x"))).collect()]
    assert got == [None, 2.0, 4.0, 6.0, None, None]
