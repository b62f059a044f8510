"""Operators that share one very large group among tasks, and the analyses built on them,
against plain Python on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from onramp.operators.distinct import count_ids, id_bitmaps, merge_bitmaps
from onramp.operators.percentiles import exact_percentiles
from onramp.operators.running import running_sums
from onramp.plans import budget, deliveries, effects, experiments, funnel, geometry, saturation

NOON = dt.datetime(2025, 3, 3, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_running_sums_equal_a_plain_sum_with_ties_and_missing_values(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("ab"), rng.randrange(60), rng.choice([None, 1, 5, -2])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, market string, time int, v int")
    got = running_sums(df, F.floor(F.col("time") / 7), ["time"], ["v"], {"own": ["market"], "total": []})
    assert set(got.columns) == {"id", "market", "time", "v", "own_v", "total_v"}
    found = {r["id"]: (r["own_v"], r["total_v"]) for r in got.collect()}
    assert found == {i: (sum(v or 0 for _, m, t, v in rows if t <= time and m == market),
                         sum(v or 0 for _, _, t, v in rows if t <= time)) for i, market, time, _ in rows}


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_percentiles_equal_a_full_sort(spark, bits):
    rng = random.Random(4)
    rows = [(rng.choice("abc"), rng.choice([rng.randrange(-50, 1000), 7, None])) for _ in range(500)] + [("d", 5)]
    got = exact_percentiles(spark.createDataFrame(rows, "g string, v long"), "v", ["g"], [0.0, 0.25, 0.9, 1.0],
                            total=("g", "all"), bin_bits=bits)
    found = {r["g"]: (r["n"], r["percentiles"]) for r in got.collect()}
    assert set(found) == {"a", "b", "c", "d", "all"}
    for group, (n, values) in found.items():
        own = [v for g, v in rows if v is not None and group in (g, "all")]
        assert n == len(own)
        assert np.allclose(values, np.quantile(own, [0.0, 0.25, 0.9, 1.0]))


def test_merged_bitmaps_count_each_id_once(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 70_000, 5), ("b", 1, 5), ("b", None, 5), ("b", -4, None)]
    maps = id_bitmaps(spark.createDataFrame(rows, "g string, id long, v int"), ["g"], "id", ["v"])
    assert {tuple(r) for r in count_ids(maps, ["g"], ["v"]).collect()} == {("a", 2, 3, 15), ("b", 2, 3, 10)}
    total = count_ids(merge_bitmaps(maps, [F.lit(1).alias("all")], ["v"]), ["all"], ["v"])
    assert [tuple(r) for r in total.collect()] == [(1, 3, 6, 25)]


def test_supply_load_counts_workers_once_and_not_at_the_end_of_their_shift(spark):
    shifts = spark.createDataFrame(
        [(1, 1, at(-120), at(0)), (2, 1, at(-60), at(60)), (2, 1, at(-30), at(90)), (3, 1, at(0), None),
         (4, 1, at(10), at(-10)), (5, 2, at(-60), at(60))],
        "worker_id long, market_id int, check_in timestamp_ntz, check_out timestamp_ntz")
    orders = spark.createDataFrame(
        [(1, 1, at(-60), at(30)), (2, 1, at(0), at(1)), (3, 1, at(0), None), (4, 1, at(90), at(95)), (5, 2, at(0), at(0))],
        "delivery_id long, market_id int, created_at timestamp_ntz, delivered_at timestamp_ntz")
    got = {r["delivery_id"]: (r["workers"], r["open_deliveries"], r["load"])
           for r in deliveries.supply_load_frame(orders, shifts).collect()}
    assert got == {1: (2, 0, 0.0), 2: (1, 1, 1.0), 3: (1, 2, 2.0), 4: (0, 0, None), 5: (1, 0, 0.0)}


def test_saturation_curve_is_recovered_and_says_when_it_is_not(spark):
    x = np.geomspace(50, 9000, 30)
    y = 12 + 80 * x ** 1.7 / (900.0 ** 1.7 + x ** 1.7)
    rows = [(1, float(a), float(b)) for a, b in zip(x, y)]
    rows += [(2, float(a), 3.0 + 0.01 * float(a)) for a in x] + [(3, 1.0, 2.0)] * 6 + [(4, 1.0, 2.0), (4, 2.0, 3.0)]
    got = {r["market_id"]: r for r in saturation.saturation_fit_frame(
        spark.createDataFrame(rows, "market_id int, x double, y double")).collect()}
    assert got[1]["converged"] and got[1]["r2"] == pytest.approx(1.0)
    assert [got[1][c] for c in "abkh"] == pytest.approx([12, 80, 900, 1.7], rel=0.01)
    assert not got[2]["converged"] and got[2]["k"] is not None
    assert [(got[m]["n"], got[m]["k"], got[m]["converged"]) for m in (3, 4)] == [(6, None, False), (2, None, False)]


def test_effects_regression_equals_one_column_per_level(spark):
    rng = np.random.default_rng(5)
    n = 600
    store, week = rng.integers(0, 40, n), rng.integers(0, 9, n)
    market = np.where(rng.random(n) < 0.1, rng.integers(0, 6, n), store % 6)
    u, v = rng.normal(size=n) + week, rng.normal(size=n)
    y = 2 * u - v + market * 3 + store / 7 + week + rng.normal(size=n)
    names = ["store", "market", "week", "u", "v", "level", "y"]
    data = spark.createDataFrame([tuple(float(c) if i > 2 else int(c) for i, c in enumerate(r))
                                  for r in zip(store, market, week, u, v, week * 2.0, y)], names)
    got = {r["term"]: r for r in effects.regress_with_effects(
        data.repartition(5), "y", ["u", "v", "level"], "store", ["market", "week"], "market").collect()}
    dummies = np.hstack([np.stack([u, v], axis=1), *[np.eye(c.max() + 1)[c] for c in (store, market, week)]])
    inverse = np.linalg.pinv(dummies.T @ dummies, hermitian=True)
    beta = inverse @ dummies.T @ y
    scores = np.zeros((6, dummies.shape[1]))
    np.add.at(scores, market, dummies * (y - dummies @ beta)[:, None])
    k = np.linalg.matrix_rank(dummies)
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse) * 6 / 5 * (n - 1) / (n - k))
    assert [got[t]["coef"] for t in "uv"] == pytest.approx(beta[:2])
    assert [got[t]["se"] for t in "uv"] == pytest.approx(errors[:2])
    assert (got["level"]["coef"], got["level"]["se"], got["level"]["n"]) == (None, None, n)
    none = effects.regress_with_effects(data.limit(0), "y", ["u"], "store", ["market", "week"], "market")
    assert [tuple(r) for r in none.collect()] == [("u", None, None, None, None, None, None, 0)]


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]
CRESCENT = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 9), (9, 9), (9, 1), (0, 1)]


def test_label_points_lie_inside_holed_and_curved_areas(spark):
    shapes = [(1, "holed", [SQUARE, [(1, 1), (3, 1), (3, 3), (1, 3)]]),
              (2, "crescent", [CRESCENT, [(9.2, 4), (9.8, 4), (9.8, 6), (9.2, 6)]]),
              (3, "line", [[(0, 0), (1, 1), (2, 2)]]), (4, "no rings", []), (5, "missing", None),
              (6, "backwards", [SQUARE[::-1]])]
    shapes = [(i, name, rings and [[(float(x), float(y)) for x, y in ring] for ring in rings])
              for i, name, rings in shapes]
    df = spark.createDataFrame(shapes, "market_id int, name string, rings array<array<struct<x:double,y:double>>>")
    points = geometry.label_points_frame(df)
    got = {r["name"]: (r["x"], r["y"]) for r in points.collect()}
    assert {n for n, p in got.items() if p[0] is None} == {
        "line", "no rings", "missing"}
    inside = points.join(df.select("market_id", "rings"), "market_id").where("x is not null").select(
        geometry.strictly_inside(F.col("rings"), F.col("x"), F.col("y")).alias("inside")).collect()
    assert len(inside) == 3 and all(r["inside"] for r in inside)


def test_budget_goes_to_the_cheapest_hours_first(spark):
    plans = [("low", 1, 10.0, 10.0), ("high", 1, 20.0, 12.0), ("low", 2, 10.0, 5.0), ("high", 2, 30.0, 45.0),
             ("high", 3, 5.0, -1.0)]
    got = {(r["scenario"], r["market_id"]): (r["spend"], r["best_spend"], r["best_hours"])
           for r in budget.budget_allocation_frame(
               spark.createDataFrame(plans, "scenario string, market_id int, spend double, hours double")).collect()}
    # Market 2 gains 1.5 hours for each unit up to 30, market 1 gains 1 up to 10 and 0.2 beyond.
    assert got == {("low", 1): (10.0, 0.0, 0.0), ("low", 2): (10.0, 20.0, pytest.approx(30.0)), ("low", 3): (0.0, 0.0, 0.0),
                   ("high", 1): (20.0, 20.0, pytest.approx(12.0)), ("high", 2): (30.0, 30.0, pytest.approx(45.0)),
                   ("high", 3): (5.0, 0.0, 0.0)}


def test_arm_effects_compare_changes_of_markets(spark):
    def rows(market, arm, pre, post):
        return [(market, arm, "pre", pre), (market, arm, "post", post)]
    data = (rows(1, "control", 10.0, 12.0) + rows(2, "control", 20.0, 26.0) + rows(3, "low", 10.0, 20.0)
            + rows(4, "low", 30.0, 44.0) + rows(5, "low", 1.0, None) + rows(6, "holdout", 1.0, 2.0))
    panel = spark.createDataFrame(data, "market_id int, arm string, period string, hours double")
    panel = panel.withColumns({m: F.col("hours") for m in experiments.EFFECT_METRICS if m != "hours"})
    got = {r["metric"]: r for r in experiments.arm_effects_frame(panel).collect()}
    assert len(got) == 10
    hours = got["hours"]
    assert (hours["arm"], hours["markets"], hours["control_markets"], hours["effect"]) == ("low", 2, 2, 8.0)
    assert hours["se"] == pytest.approx((8 / 2 + 8 / 2) ** 0.5)
    assert hours["relative"] == pytest.approx(8 / 20)


def test_daily_rates_need_the_step_before_within_two_days(spark):
    day = dt.datetime(2025, 3, 3)
    steps = funnel.DAILY_CHAIN[1:]
    same = [day] * len(steps)
    late = [day + dt.timedelta(days=2)] + [None] * (len(steps) - 1)
    flags = ["waitlist_after_vehicle", "waitlist_before_bgc", "waitlist_other"]
    rows = [(day.date(), *same, False, False, False), (day.date(), *late, False, False, False),
            (day.date(), *same, False, True, False)]
    schema = "applied_date date, " + ", ".join(f"{s} timestamp_ntz" for s in steps) + ", " + ", ".join(
        f"{f} boolean" for f in flags)
    got = {(r["day"].day, r["metric"]): (r["numerator"], r["denominator"])
           for r in funnel.daily_conversion_frame(spark.createDataFrame(rows, schema)).collect()}
    assert got[3, "applied_to_vehicle_rendered"] == (1, 2)
    assert got[2, "applied_to_vehicle_rendered"] == (1, 2)
    assert got[3, "applied_to_first_job"] == (1, 2) and got[2, "applied_to_first_job"] == (0, 2)
