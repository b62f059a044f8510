"""Small hand-worked cases for the column functions and operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from onramp.functions.columns import div0, minutes_crossed, normalize_city, to_local, week_start
from onramp.operators.events import first_by_time, last_by_time
from onramp.operators.joins import left_join_nullable
from onramp.plans import cohorts, curves, funnel, variance
from onramp.plans.calendar import us_federal_holidays

T = dt.datetime


def test_div0_gives_zero_on_zero_and_null_on_null(spark):
    df = spark.createDataFrame([(6.0, 3.0), (6.0, 0.0), (6.0, None)], "a double, b double")
    assert [r[0] for r in df.select(div0("a", "b")).collect()] == [2.0, 0.0, None]


def test_minutes_crossed_counts_boundaries(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_crossed("a", "b")).first()[0] == 1


def test_to_local_converts_utc_to_los_angeles(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 10, 30),)], "t timestamp_ntz")
    assert df.select(to_local("t")).first()[0] == T(2024, 3, 10, 3, 30)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [dt.date(2024, 1, 1),
                                                                    dt.date(2024, 1, 8)]


def test_percentiles_interpolated_and_discrete(spark):
    df = spark.createDataFrame([(float(x),) for x in range(4)], "x double")
    row = df.agg(F.percentile("x", 0.25),
                 F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY x)")).first()
    assert row[0] == pytest.approx(0.75) and row[1] == 0.0


def test_first_and_last_by_time_break_ties_by_value(spark):
    df = spark.createDataFrame(
        [("k", T(2024, 1, 1), "b"), ("k", T(2024, 1, 1), "a"), ("k", T(2024, 1, 2), "x"),
         ("k", T(2024, 1, 2), "y"), ("k", T(2024, 1, 2), None)],
        "k string, t timestamp_ntz, v string")
    row = df.groupBy("k").agg(first_by_time("v", "t").alias("f"),
                              last_by_time("v", "t").alias("l")).first()
    assert (row.f, row.l) == ("a", "y")


def test_left_join_nullable_equals_plain_left_join(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, None)], "id int, k int")
    right = spark.createDataFrame([(10, "x"), (30, "y")], "k int, v string")
    got = sorted((r.id, r.k, r.v) for r in left_join_nullable(left, right, "k", "id").collect())
    want = sorted((r.id, r.k, r.v) for r in left.join(right, "k", "left").collect())
    assert got == want


def test_left_join_nullable_spreads_null_keys_over_the_tasks(spark):
    left = spark.range(1000).selectExpr("id", "if(id < 900, null, id) AS k")
    right = spark.range(900, 1000).selectExpr("id AS k", "id AS v")
    before = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = (left_join_nullable(left, right, "k", "id").groupBy(F.spark_partition_id().alias("task"))
                .agg(F.count_if(F.col("k").isNull()).alias("nulls")).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.nulls for r in rows) == 900 and max(r.nulls for r in rows) < 450


def test_normalize_city_handles_saint_dots_and_spaces(spark):
    df = spark.createDataFrame([(" st.  Louis ",), ("Saint Louis",), ("ST LOUIS",)], "c string")
    assert {r[0] for r in df.select(normalize_city("c")).collect()} == {"SAINT LOUIS"}


def test_backfill_takes_next_later_value(spark):
    t2, t4 = T(2024, 1, 2), T(2024, 1, 4)
    df = spark.createDataFrame([(None, t2, None, t4, None)],
                               "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz, "
                               "d timestamp_ntz, e timestamp_ntz")
    row = funnel.backfill_next(df, ["a", "b", "c", "d", "e"]).first()
    assert tuple(row) == (t2, t2, t4, t4, None)


def test_mean_gap_backfill_uses_capped_mean(spark):
    # Made-up applicants: three with both raw values (gaps 10, 20, 900 minutes
    # between the first two milestones), one missing the first milestone.
    rows = []
    base = T(2024, 1, 1, 9, 0)
    for i, gap in enumerate([10, 20, 900]):
        rows.append((i, dt.date(2024, 1, 1), base, base + dt.timedelta(minutes=gap)))
    rows.append((9, dt.date(2024, 1, 1), None, T(2024, 1, 1, 12, 0)))
    schema = "applicant_id long, applied_date date, " + ", ".join(
        f"{m} timestamp_ntz" for m in funnel.MILESTONES[:2])
    df = spark.createDataFrame(rows, schema)
    for m in funnel.MILESTONES[2:]:
        df = df.withColumn(m, F.lit(None).cast("timestamp_ntz"))
    caps = {"first": 600, "last": 1000, "other": 600}
    out = {r.applicant_id: r for r in
           funnel.mean_gap_backfill_frame(df, dt.date(2024, 1, 1), caps).collect()}
    assert out[9].vehicle_rendered == T(2024, 1, 1, 11, 45)
    assert out[9].backfilled and not out[0].backfilled


def test_duplicates_ignore_same_day_ties_and_null_phones(spark):
    # Made-up phone numbers.
    df = spark.createDataFrame(
        [(1, "+10000000001", dt.date(2024, 1, 1)), (2, "+10000000001", dt.date(2024, 1, 1)),
         (3, "+10000000001", dt.date(2024, 1, 5)), (4, None, dt.date(2024, 1, 9))],
        "applicant_id long, phone string, applied_date date")
    out = {r.applicant_id: r for r in funnel.duplicate_flags_frame(df).collect()}
    assert [out[i].is_duplicate for i in (1, 2, 3, 4)] == [False, False, True, False]
    assert out[3].phone_applicants == 3 and out[4].phone_applicants is None


def test_decline_streaks(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(5)]
    rates = spark.createDataFrame([(w, "m", float(v), 1.0, 1.0)
                                   for w, v in zip(weeks, [10, 9, 7, 7, 6])],
                                  "week date, metric string, value double, upstream double, "
                                  "downstream double")
    out = variance.decline_streaks_frame(variance.rate_variances_frame(rates)).orderBy("week")
    rows = out.collect()
    assert [r.streak for r in rows] == [0, 1, 2, 0, 1]
    assert [r.fall for r in rows] == [0.0, -1.0, -3.0, 0.0, -1.0]


def test_marginal_cost_first_row(spark):
    rollup = spark.createDataFrame(
        [(1, "s1", 100.0, 10.0, 10.0, 10.0, 10.0), (1, "s2", 300.0, 20.0, 20.0, 20.0, 20.0)],
        "market_id int, scenario string, spend double, applicants double, new_workers double, "
        "wad double, hours double")
    null_first = cohorts.marginal_cost_frame(rollup).orderBy("spend").collect()
    own_first = cohorts.marginal_cost_frame(rollup, first="own").orderBy("spend").collect()
    assert [r.m_new_workers for r in null_first] == [None, 20.0]
    assert [r.m_new_workers for r in own_first] == [10.0, 20.0]


def test_cohort_projection_convolution(spark):
    plans = spark.createDataFrame([(1, 100.0)], "market_id int, applicants double")
    landing = spark.createDataFrame([(1, 0, 0.2), (1, 1, 0.1)], "market_id int, h int, landing double")
    retention = spark.createDataFrame([(1, 0, 1.0), (1, 1, 0.5)],
                                      "market_id int, t int, retention double")
    r = cohorts.cohort_projection_frame(plans, landing, retention, horizon=1).first()
    assert (r.new_workers, r.wad, r.hours) == pytest.approx((30.0, 40.0, 520.0))


def test_power_fit_and_inversion(spark):
    data = spark.createDataFrame([(1, float(x), 1.0 + 2.0 * x * x) for x in range(1, 5)],
                                 "market_id int, x double, y double")
    fit = {r.kind: r for r in curves.fit_curves(data).collect()}
    p = fit["power"]
    assert (p.a, p.b, p.r2) == pytest.approx((1.0, 2.0, 1.0))
    targets = spark.createDataFrame([(1, 19.0)], "market_id int, y double")
    models = curves.fit_curves(data).where("kind = 'power'")
    assert curves.invert_frame(models, targets).first().x == pytest.approx(3.0)
    q = fit["quadratic"]
    assert (q.a, q.b, q.c) == pytest.approx((1.0, 0.0, 2.0), abs=1e-6)


def test_interpolation_clamps_and_hits(spark):
    curve = spark.createDataFrame([(1, 0.0, 0.0), (1, 10.0, 100.0)],
                                  "market_id int, x double, y double")
    targets = spark.createDataFrame([(1, -5.0), (1, 0.0), (1, 2.5), (1, 20.0)],
                                    "market_id int, x double")
    got = {r.x: r.y for r in curves.interpolate_frame(curve, targets).collect()}
    assert got == {-5.0: 0.0, 0.0: 0.0, 2.5: 25.0, 20.0: 100.0}


def test_binned_trim_average_rank_share(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(weeks=i), float(i), float(v))
            for i, v in enumerate([10, 20, 20, 30])]
    df = spark.createDataFrame(rows, "market_id int, week date, x double, y double")
    kept = curves.binned_trim_frame(df, bins=1, keep=0.9)
    # shares 0.25, 0.625, 0.625, 1.0: the largest CPA is cut
    assert sorted(r.y for r in kept.collect()) == [10.0, 20.0, 20.0]


def test_us_federal_holidays(spark):
    years = spark.createDataFrame([(2024,)], "year int")
    got = {r.holiday_name: r.holiday_date for r in us_federal_holidays(years).collect()}
    assert got["Thanksgiving Day"] == dt.date(2024, 11, 28)
    assert got["Memorial Day"] == dt.date(2024, 5, 27)
    assert got["Martin Luther King Jr. Day"] == dt.date(2024, 1, 15)
    assert len(got) == 11


@pytest.mark.parametrize("kind,shape", [
    ("log_shift", lambda x: math.log(x + 1.0)),
    ("hill", lambda x: x / (1.0 + x)),
])
def test_extra_shapes_fit_exactly_and_invert(spark, kind, shape):
    xs = [0.5, 1.0, 2.0, 4.0, 8.0]
    data = spark.createDataFrame([(1, x, 2.0 + 3.0 * shape(x)) for x in xs],
                                 "market_id int, x double, y double")
    models = curves.fit_curves(data, [kind]).select("market_id", "kind", "a", "b", "c", "s", "r2")
    row = models.first()
    assert (row.a, row.b, row.r2) == (pytest.approx(2.0), pytest.approx(3.0), pytest.approx(1.0))
    targets = spark.createDataFrame([(1, 2.0 + 3.0 * shape(3.0))], "market_id int, y double")
    assert curves.invert_frame(models, targets).first().x == pytest.approx(3.0)
    points = spark.createDataFrame([(1, 3.0)], "market_id int, x double")
    assert curves.predict_frame(models, points).first().y == pytest.approx(2.0 + 3.0 * shape(3.0))


def test_cohort_age_steps_match_every_week_brute_force(spark):
    # Made-up applicants: one converts in its first week, one applied 40 days
    # earlier, one converted before a later milestone, one has no milestones.
    D = dt.date
    rows = [
        (1, 7, D(2024, 3, 4), T(2024, 3, 5, 9), T(2024, 3, 6, 9), D(2024, 3, 7)),
        (2, 7, D(2024, 1, 25), T(2024, 3, 5, 9), None, D(2024, 3, 20)),
        (3, 8, D(2024, 2, 1), T(2024, 2, 2, 9), T(2024, 3, 12, 9), D(2024, 2, 20)),
        (4, 8, D(2024, 3, 1), None, None, None),
        (5, 8, D(2024, 3, 14), T(2024, 3, 12, 9), None, None),
    ]
    base = spark.createDataFrame(
        rows, "applicant_id bigint, market_id int, applied_date date, "
              "vehicle_rendered timestamp_ntz, idv_rendered timestamp_ntz, first_job date")
    others = [m for m in funnel.MILESTONES if m not in ("vehicle_rendered", "idv_rendered")]
    df = base.select("*", F.col("first_job").cast("timestamp_ntz").alias("fj"),
                     *[F.lit(None).cast("timestamp_ntz").alias(m) for m in others]
                     ).drop("first_job").withColumnRenamed("fj", "first_job")
    got = {(r.week, r.cohort_age, r.market_id): (r.active_applicants, r.vehicle_rendered,
                                                 r.idv_rendered)
           for r in funnel.cohort_age_steps_frame(df).collect()}

    def label(applied, converted, week):
        if converted is not None and converted < week:
            return "unmapped"
        if applied > week + dt.timedelta(days=6):
            return "applied_later"
        if applied >= week:
            return "applied_this_week"
        if applied >= week - dt.timedelta(days=30):
            return "applied_1_30d"
        if applied >= week - dt.timedelta(days=180):
            return "applied_31_180d"
        return "applied_180d_plus"

    want = {}
    monday = D(2024, 1, 1)
    for k in range(20):  # every calendar week against every applicant
        week = monday + dt.timedelta(weeks=k)
        end = week + dt.timedelta(days=7)
        for _, market, applied, vr, ir, fj in rows:
            hits = [t is not None and week <= t.date() < end for t in (vr, ir)]
            if not any(hits):
                continue
            key = (week, label(applied, fj, week), market)
            a, v, i = want.get(key, (0, 0, 0))
            want[key] = (a + 1, v + hits[0], i + hits[1])
    assert got == want


def test_kernels_for_all_horizons_equal_one_horizon_at_a_time(spark, data_dir):
    from onramp.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/sf0.01")
    landing = cohorts.landing_curve_frame(t.applicants)
    retention = cohorts.retention_curve_frame(t.deliveries)
    land_rows = landing.collect()
    ret_rows = {(r.market_id, r.t): r.retention for r in retention.collect()}
    together = {(r.market_id, r.horizon): (r.k_new, r.k_wad) for r in
                cohorts.projection_kernels_by_horizon(landing, retention, [0, 5, 12]).collect()}
    for h in (0, 5, 12):
        for r in cohorts.projection_kernels_by_horizon(landing, retention, [h]).collect():
            assert together[(r.market_id, h)] == pytest.approx((r.k_new, r.k_wad))
        brute = {}
        for lr in land_rows:
            if lr.h <= h:
                ret = sum(v for (m, tt), v in ret_rows.items() if m == lr.market_id and tt <= h - lr.h)
                k_new, k_wad = brute.get(lr.market_id, (0.0, 0.0))
                brute[lr.market_id] = (k_new + lr.landing, k_wad + lr.landing * ret)
        for m, v in brute.items():
            assert together[(m, h)] == pytest.approx(v)


def test_weighted_fits_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    xs = rng.uniform(1e5, 2e7, 30)
    ys = 50 + 3e-6 * xs + 2e-13 * xs ** 2 + rng.normal(0, 5, 30)
    ws = rng.uniform(0.5, 3.0, 30)
    data = spark.createDataFrame([(1, float(x), float(y), float(w)) for x, y, w in zip(xs, ys, ws)],
                                 "market_id int, x double, y double, w double")
    got = {r.kind: r for r in curves.fit_curves(data, ["linear", "quadratic"], weight="w").collect()}
    k = xs.max()
    for kind, cols in (("linear", [np.ones(30), xs / k]),
                       ("quadratic", [np.ones(30), xs / k, (xs / k) ** 2])):
        X = np.column_stack(cols)
        sw = np.sqrt(ws)
        beta = np.linalg.lstsq(X * sw[:, None], ys * sw, rcond=None)[0]
        beta = beta / np.array([1.0, k, k * k][:len(cols)])
        X = np.column_stack([np.ones(30), xs, xs ** 2][:len(cols)])
        e = ys - X @ beta
        ybar = np.average(ys, weights=ws)
        r2 = 1 - (ws * e ** 2).sum() / (ws * (ys - ybar) ** 2).sum()
        r = got[kind]
        assert (r.a, r.b) == (pytest.approx(beta[0], rel=1e-6), pytest.approx(beta[1], rel=1e-6))
        if kind == "quadratic":
            assert r.c == pytest.approx(beta[2], rel=1e-5)
        assert r.r2 == pytest.approx(r2, rel=1e-9)
    ones = data.withColumn("w", F.lit(1.0))
    plain = {r.kind: r for r in curves.fit_curves(data, ["linear"]).collect()}
    unit = {r.kind: r for r in curves.fit_curves(ones, ["linear"], weight="w").collect()}
    assert (unit["linear"].a, unit["linear"].r2) == (pytest.approx(plain["linear"].a),
                                                     pytest.approx(plain["linear"].r2))


def test_hourly_supply_splits_shifts_over_clock_hours(spark):
    from onramp.plans import regions
    # Made-up shift, UTC: 17:30 to 19:15 on 2024-06-03 is 10:30-12:15 in Los Angeles.
    shifts = spark.createDataFrame([(T(2024, 6, 3, 17, 30), T(2024, 6, 3, 19, 15)),
                                    (T(2024, 6, 3, 18, 0), None)],
                                   "check_in timestamp_ntz, check_out timestamp_ntz")
    deliveries = spark.createDataFrame([(T(2024, 6, 3, 18, 5), True), (T(2024, 6, 3, 18, 6), False)],
                                       "created_at timestamp_ntz, is_valid boolean")
    got = {r.hour: (r.online_hours, r.deliveries)
           for r in regions.hourly_supply_frame(shifts, deliveries).collect()}
    assert got == {10: (pytest.approx(0.5), 0), 11: (pytest.approx(1.0), 1),
                   12: (pytest.approx(0.25), 0)}


def test_date_spine_days_weeks_months(spark):
    from onramp.plans.calendar import date_spine
    b = spark.createDataFrame([(1, dt.date(2024, 1, 29), dt.date(2024, 3, 1))],
                              "k int, lo date, hi date")
    months = [r.period for r in date_spine(b, "lo", "hi", "month").collect()]
    weeks = date_spine(b, "lo", "hi", "week").count()
    days = date_spine(b, "lo", "hi", "day").count()
    assert months == [dt.date(2024, 1, 29), dt.date(2024, 2, 29)] and weeks == 5 and days == 33


def test_exposure_lifetime_and_activity_in_activation_week(spark, small):
    from onramp.sources.tables import Tables
    t = Tables(spark, small)
    week = {r.worker_id: r.total for r in funnel.busy_exposure_frame(
        t.applicants, t.step_events, t.impressions).collect()}
    life = {r.worker_id: r.total for r in funnel.busy_exposure_frame(
        t.applicants, t.step_events, t.impressions, lifetime=True).collect()}
    assert set(week) <= set(life) and all(life[w] >= n for w, n in week.items())
    assert any(life[w] > week.get(w, 0) for w in life)
    acts = {r.worker_id: r.activation_week for r in
            funnel.worker_activations(t.applicants, t.step_events).collect()}
    only = funnel.weekly_worker_activity(spark, small, activation_week_only=True).collect()
    assert only and all(r.week == acts[r.worker_id] for r in only)
    dims = funnel.weekly_step_funnel_frame(
        funnel.applicant_profile_frame(t), None, ["market_id"]).columns
    assert dims[:3] == ["week", "market_id", "applicants"]


def test_retention_from_shifts_starts_at_one(spark, small):
    r = cohorts.retention_curve(spark, small, source="shifts")
    assert {round(x.retention, 9) for x in r.where("t = 0").collect()} == {1.0}
    assert r.where("t > 0 AND retention > 1").count() == 0


def test_chained_predictions_feed_each_output_forward(spark):
    m1 = spark.createDataFrame([(1, "linear", 1.0, 2.0, None, None)],
                               "market_id int, kind string, a double, b double, c double, s double")
    m2 = spark.createDataFrame([(1, "power", 0.0, 0.5, None, None)],
                               "market_id int, kind string, a double, b double, c double, s double")
    pts = spark.createDataFrame([(1, 1.0), (1, 2.0)], "market_id int, x double")
    got = {r.x: (r.y_1, r.y_2) for r in curves.chain_predictions([m1, m2], pts).collect()}
    assert got == {1.0: (3.0, 4.5), 2.0: (5.0, 12.5)}


def test_verification_gate_funnel_counts_and_medians(spark, small):
    import statistics
    from onramp.sources.tables import Tables
    t = Tables(spark, small)
    timeline = funnel.verification_substep_frame(t)
    markets = {r.applicant_id: r.market_id for r in t.applicants.collect()}
    groups = {}
    for r in timeline.collect():
        monday = r.idv_rendered.date() - dt.timedelta(days=r.idv_rendered.weekday())
        groups.setdefault((monday, markets[r.applicant_id]), []).append(r)
    got = {(r.week, r.market_id): r for r in funnel.verification_gate_frame(
        timeline, t.applicants).collect()}
    assert set(got) == set(groups)

    def minutes(a, b):
        return (b.replace(second=0, microsecond=0) - a.replace(second=0, microsecond=0)
                ).total_seconds() // 60
    for key, rows in groups.items():
        g = got[key]
        assert g.gate == len(rows)
        assert g.selfie_submitted == sum(r.selfie_submitted is not None for r in rows)
        waits = [minutes(r.idv_rendered, r.inquiry_completed) for r in rows
                 if r.inquiry_completed is not None]
        waits = [w for w in waits if w >= 0]
        if waits:
            assert g.median_minutes_to_completed == pytest.approx(statistics.median(waits))
        else:
            assert g.median_minutes_to_completed is None


def test_quadratic_inversion_can_return_both_roots(spark):
    # y = 1 - 4x + x²: y = -2 at x = 1 and x = 3.
    models = spark.createDataFrame([(1, "quadratic", 1.0, -4.0, 1.0, None)],
                                   "market_id int, kind string, a double, b double, c double, s double")
    targets = spark.createDataFrame([(1, -2.0), (1, -9.0)], "market_id int, y double")
    both = sorted((r.y, r.x) for r in curves.invert_frame(models, targets, roots="both").collect()
                  if r.x is not None)
    assert both == [(-2.0, pytest.approx(1.0)), (-2.0, pytest.approx(3.0))]
    largest = {r.y: r.x for r in curves.invert_frame(models, targets).collect()}
    assert largest[-2.0] == pytest.approx(3.0) and largest[-9.0] is None
