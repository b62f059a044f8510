"""Polygon centroids and point-in-polygon: worked cases and a brute-force check."""

from __future__ import annotations

import random

import pytest

from onramp.plans import geometry

SQUARE_WITH_HOLE = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
                    [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
RINGS = "rings array<array<struct<x: double, y: double>>>"


def _markets(spark, polys):
    return spark.createDataFrame(
        [(i, [[{"x": x, "y": y} for x, y in ring] for ring in rings])
         for i, rings in enumerate(polys, start=1)], f"market_id int, {RINGS}")


def test_centroid_subtracts_holes(spark):
    row = geometry.centroids_frame(_markets(spark, [SQUARE_WITH_HOLE])).first()
    # Outer area 16 centred at (2, 2), hole area 1 centred at (1.5, 1.5).
    assert row.area == pytest.approx(15.0)
    assert (row.cx, row.cy) == (pytest.approx((32.0 - 1.5) / 15.0),
                                pytest.approx((32.0 - 1.5) / 15.0))


def test_points_inside_outside_hole_and_boundary(spark):
    stores = spark.createDataFrame(
        [(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 0.0, 2.0), (4, 2.0, 1.5), (5, None, 1.0),
         (6, 5.0, 5.0)], "store_id bigint, x double, y double")
    got = geometry.stores_within_long(stores, _markets(spark, [SQUARE_WITH_HOLE]))
    assert [(r.market_id, r.store_id) for r in got.collect()] == [(1, 1)]


def _inside(ring, px, py):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_edge(ring, px, py):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
    return False


def test_stores_within_markets_equals_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from onramp.sources.tables import Tables
    t = Tables(spark, root)
    markets = [(r.market_id, [[(p.x, p.y) for p in ring] for ring in r.rings])
               for r in t.markets.collect()]
    stores = [(r.store_id, r.x, r.y) for r in t.stores.collect()]
    want = set()
    for mid, rings in markets:
        rings = [ring if ring[0] == ring[-1] else ring + ring[:1] for ring in rings]
        for sid, x, y in stores:
            if x is None or y is None:
                continue
            if any(_on_edge(r, x, y) for r in rings):
                continue
            if _inside(rings[0], x, y) and not any(_inside(h, x, y) for h in rings[1:]):
                want.add((mid, sid))
    long = geometry.stores_within_markets_long(spark, root)
    assert {(r.market_id, r.store_id) for r in long.collect()} == want
    lists = {r.market_id: list(r.store_ids) for r in geometry.stores_within_markets(spark, root)
             .collect()}
    assert lists == {m: sorted(s for mm, s in want if mm == m) for m in {m for m, _ in want}}


def test_one_huge_and_many_tiny_markets_meet_few_stores(spark):
    rng = random.Random(6)
    tiny = [[[(x, y), (x + 0.9, y), (x + 0.5, y + 0.9)]] for x in range(20) for y in range(20)]
    huge = [[(-5000.0, -5000.0), (5000.0, -4000.0), (4500.0, 5000.0), (-4000.0, 4800.0)], [(-1.0, -1.0), (21.0, -1.0),
                                                                                       (21.0, 21.0), (-1.0, 21.0)]]
    markets = _markets(spark, [huge, *[[[(float(x), float(y)) for x, y in ring] for ring in m] for m in tiny]])
    near = [(rng.uniform(0, 20), rng.uniform(0, 20)) for _ in range(1500)]
    far = [(rng.uniform(-6000, 6000), rng.uniform(-6000, 6000)) for _ in range(1500)]
    stores = [(i, *p) for i, p in enumerate(near + far + [(5000.0, -4000.0), (3.0, 3.0)])]
    points = spark.createDataFrame(stores, "store_id bigint, x double, y double")
    want = set()
    for market, rings in enumerate([huge, *tiny], start=1):
        rings = [ring + ring[:1] for ring in rings]
        want |= {(market, i) for i, x, y in stores if not any(_on_edge(r, x, y) for r in rings)
                 and _inside(rings[0], x, y) and not any(_inside(h, x, y) for h in rings[1:])}
    assert {tuple(r) for r in geometry.stores_within_long(points, markets).collect()} == want
    candidates = geometry.store_candidates(points, geometry.market_cells(markets))
    # All pairs would be 1.2 million; inner cells need no test of the polygon at all.
    assert candidates.count() < 2.5 * len(stores)
    assert candidates.where("not inner").count() < 1.5 * len(stores)
