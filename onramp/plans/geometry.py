"""Planar market geometry: polygon centroids, stores inside markets, markets in a box.

Polygons are ``rings: array<array<struct<x, y>>>`` (outer ring first, holes
after).  Centroids and point tests run as Spark higher-order functions (``zip_with``,
``aggregate``, ``exists``) inside the JVM, one polygon per row.

Point-in-polygon uses an equi-join on the cells of a quadtree instead of testing
every store against every market.  Each market starts from cells as large as itself;
those that its boundary crosses are quartered a few times, those outside are dropped.
Cells are therefore fine along boundaries and coarse inside, whatever the sizes of the
markets.  A store in an inner cell is inside; only those in boundary cells take the
exact even-odd ray test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.operators.scalars import with_scalars
from onramp.sources.sinks import materialize
from onramp.sources.tables import Tables

# How often boundary cells are quartered: their width ends at 1/16 of the market's or less.
SPLITS = 4
CELL_COLUMNS = ["market_id", "level", "cx", "cy", "inner"]
CELL_SCHEMA = pa.schema([("market_id", pa.int32()), ("level", pa.int32()), ("cx", pa.int64()), ("cy", pa.int64()),
                         ("inner", pa.bool_())])


def _closed(ring: Column) -> Column:
    """The ring with its first point repeated at the end if it is not already."""
    return F.when(F.size(ring) == 0, ring).when(
        F.element_at(ring, 1) == F.element_at(ring, -1), ring).otherwise(
        F.concat(ring, F.array(F.element_at(ring, 1))))


def _edges(ring: Column) -> Column:
    """Array of (p, q) consecutive point pairs of a closed ring."""
    r = _closed(ring)
    n = F.size(r)
    return F.arrays_zip(F.slice(r, 1, n - 1).alias("p"), F.slice(r, 2, n - 1).alias("q"))


def _ring_moments(ring: Column) -> Column:
    """struct(a2, cx6, cy6): twice the signed area and the centroid moments."""
    def cross(e):
        return e.p.x * e.q.y - e.q.x * e.p.y

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    return F.aggregate(
        _edges(ring), zero,
        lambda acc, e: F.struct(
            (acc.a2 + cross(e)).alias("a2"),
            (acc.cx6 + (e.p.x + e.q.x) * cross(e)).alias("cx6"),
            (acc.cy6 + (e.p.y + e.q.y) * cross(e)).alias("cy6")))


def centroid_columns(rings: Column) -> tuple[Column, Column, Column]:
    """(area, cx, cy) of a polygon; holes subtract; NULL for an empty polygon."""
    parts = F.transform(rings, lambda r: _ring_moments(r))
    signed = F.transform(parts, lambda m, i: F.struct(
        (F.when(i == 0, 1.0).otherwise(-1.0) * F.abs(m.a2) / 2.0).alias("w"),
        F.when(m.a2 != 0, m.cx6 / (3.0 * m.a2)).alias("cx"),
        F.when(m.a2 != 0, m.cy6 / (3.0 * m.a2)).alias("cy")))
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy"))
    tot = F.aggregate(signed, zero, lambda acc, s: F.struct(
        (acc.w + s.w).alias("w"),
        (acc.wx + s.w * F.coalesce(s.cx, F.lit(0.0))).alias("wx"),
        (acc.wy + s.w * F.coalesce(s.cy, F.lit(0.0))).alias("wy")))
    empty = rings.isNull() | (F.size(rings) == 0) | (F.size(F.element_at(rings, 1)) == 0)
    area = F.when(~empty, tot.w)
    cx = F.when(~empty & (tot.w != 0), tot.wx / tot.w)
    cy = F.when(~empty & (tot.w != 0), tot.wy / tot.w)
    return area, cx, cy


def centroids_frame(markets: DataFrame) -> DataFrame:
    area, cx, cy = centroid_columns(F.col("rings"))
    return markets.select("market_id", area.alias("area"), cx.alias("cx"), cy.alias("cy"))


def market_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted planar centroid and area of each market polygon, holes subtracted."""
    return centroids_frame(Tables(spark, root).markets)


def _on_edge(ring: Column, px: Column, py: Column) -> Column:
    """True when the point lies on some edge of the ring."""
    def hit(e):
        cross = (e.q.x - e.p.x) * (py - e.p.y) - (e.q.y - e.p.y) * (px - e.p.x)
        return ((cross == 0)
                & (px >= F.least(e.p.x, e.q.x)) & (px <= F.greatest(e.p.x, e.q.x))
                & (py >= F.least(e.p.y, e.q.y)) & (py <= F.greatest(e.p.y, e.q.y)))
    return F.exists(_edges(ring), hit)


def _inside_ring(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray casting: an odd number of edge crossings to the right."""
    def crosses(e):
        straddles = (e.p.y > py) != (e.q.y > py)
        x_at = (e.q.x - e.p.x) * (py - e.p.y) / F.when(straddles, e.q.y - e.p.y) + e.p.x
        return F.coalesce(straddles & (px < x_at), F.lit(False))
    n = F.aggregate(_edges(ring), F.lit(0),
                    lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return (n % 2) == 1


def strictly_inside(rings: Column, px: Column, py: Column) -> Column:
    """Inside the outer ring and no hole; points on any boundary are outside."""
    outer = F.element_at(rings, 1)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    on_boundary = F.exists(rings, lambda r: _on_edge(r, px, py))
    in_hole = F.exists(holes, lambda r: _inside_ring(r, px, py))
    return _inside_ring(outer, px, py) & ~on_boundary & ~in_hole


def label_points_frame(markets: DataFrame) -> DataFrame:
    """A point strictly inside each market: the middle of its roomiest inner stretch.

    Level lines halfway between neighbouring corner heights meet no corner.  The edges cut
    each line into stretches, and a stretch is as roomy as the smaller of its width and the
    height between the two corners.  ``x`` and ``y`` are NULL for a market without an inside.
    """
    corners = F.flatten("rings")
    heights = F.array_sort(F.array_distinct(F.transform(corners, lambda p: p.y)))
    gaps = F.zip_with(F.slice(heights, 1, F.greatest(F.size(heights) - 1, F.lit(0))),
                      F.slice(heights, 2, F.greatest(F.size(heights) - 1, F.lit(0))),
                      lambda low, high: F.struct(((low + high) / 2).alias("y"), (high - low).alias("height")))
    lines = markets.select("market_id", "name", "rings", F.explode_outer(gaps).alias("line"))
    y = F.col("line.y")

    def crossing(edge: Column) -> Column:
        straddles = (edge.p.y > y) != (edge.q.y > y)
        return F.when(straddles, edge.p.x + (y - edge.p.y) * (edge.q.x - edge.p.x)
                      / F.when(straddles, edge.q.y - edge.p.y))

    cuts = F.array_sort(F.array_compact(F.flatten(F.transform(
        "rings", lambda ring: F.transform(_edges(ring), crossing)))))
    lines = lines.withColumn("cuts", cuts)
    stretches = F.zip_with(F.slice("cuts", 1, F.greatest(F.size("cuts") - 1, F.lit(0))),
                           F.slice("cuts", 2, F.greatest(F.size("cuts") - 1, F.lit(0))),
                           lambda left, right: F.struct(F.least(right - left, F.col("line.height")).alias("room"),
                                                        ((left + right) / 2).alias("x"), y.alias("y")))
    inner = F.filter(stretches, lambda s: strictly_inside(F.col("rings"), s.x, s.y))
    best = lines.groupBy("market_id", "name").agg(F.max(F.array_max(inner)).alias("best"))
    return best.select("market_id", "name", "best.x", "best.y")


def market_label_points(spark: SparkSession, root: str) -> DataFrame:
    """A point surely inside each market's area, where a map can put its label."""
    return label_points_frame(Tables(spark, root).markets)


def quadtree_cells(rings: list[np.ndarray], splits: int) -> Iterator[tuple[int, int, int, bool]]:
    """(level, x, y, inner) of the cells that cover a polygon; a cell is 2 ** level wide.

    The first cells are as wide as the polygon.  Those that an edge may cross are quartered
    ``splits`` times; any other cell lies inside or outside as a whole.
    """
    closed = [np.vstack([ring, ring[:1]]) for ring in rings if len(ring)]
    if not closed or not (np.ptp(closed[0], axis=0) > 0).all():
        return
    start, end = np.vstack([r[:-1] for r in closed]), np.vstack([r[1:] for r in closed])
    step = end - start
    level = math.ceil(math.log2(np.ptp(closed[0], axis=0).max()))
    low, high = (np.floor(edge / 2.0 ** level).astype(np.int64) for edge in (closed[0].min(axis=0), closed[0].max(axis=0)))
    cells = np.array([(x, y) for x in range(low[0], high[0] + 1) for y in range(low[1], high[1] + 1)])
    for split in range(splits + 1):
        width = 2.0 ** level
        crossed = np.zeros(len(cells), bool)
        for at, cell in enumerate(cells * width):
            near = np.flatnonzero((np.minimum(start, end) <= cell + width).all(axis=1)
                                  & (np.maximum(start, end) >= cell).all(axis=1))
            corners = np.array([cell + (i * width, j * width) for i in (0, 1) for j in (0, 1)])[:, None] - start[near]
            side = step[near, 0] * corners[..., 1] - step[near, 1] * corners[..., 0]
            # Rounding may only ever add edges: a cell taken for inner is never tested again.
            slack = 1e-9 * np.abs(step[near]).sum(axis=1) * (width + np.abs(cell).sum())
            crossed[at] = ((side.min(axis=0) <= slack) & (side.max(axis=0) >= -slack)).any()
        for (x, y), edge in zip(cells, crossed):
            if edge and split == splits or not edge and _holds(closed, (np.array([x, y]) + 0.5) * width):
                yield level, int(x), int(y), not edge
        cells = np.concatenate([2 * cells[crossed] + (i, j) for i in (0, 1) for j in (0, 1)])
        level -= 1


def _holds(closed: list[np.ndarray], point: np.ndarray) -> bool:
    """Even-odd test of a point on no edge: inside the first ring and in none of the others."""
    inside = []
    for ring in closed:
        (px, py), (qx, qy) = ring[:-1].T, ring[1:].T
        straddles = np.flatnonzero((py > point[1]) != (qy > point[1]))
        at = px[straddles] + (point[1] - py[straddles]) * (qx - px)[straddles] / (qy - py)[straddles]
        inside.append(np.count_nonzero(at > point[0]) % 2 == 1)
    return inside[0] and not any(inside[1:])


def market_cells(markets: DataFrame, splits: int = SPLITS) -> DataFrame:
    """Quadtree cells (``level``, ``cx``, ``cy``) that cover each market, with ``inner`` true where
    the whole cell lies inside it and the market's ``rings`` where it does not."""
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(market, *cell) for market, rings in zip(*(c.to_pylist() for c in batch.columns))
                    for cell in quadtree_cells([np.array([(p["x"], p["y"]) for p in ring]) for ring in rings or []],
                                               splits)]
            yield pa.RecordBatch.from_pylist([dict(zip(CELL_COLUMNS, row)) for row in rows], CELL_SCHEMA)

    cells = markets.select("market_id", "rings").mapInArrow(
        cover, "market_id int, level int, cx long, cy long, inner boolean")
    return (cells.join(markets.select("market_id", "rings"), "market_id")
            .withColumn("rings", F.when(~F.col("inner"), F.col("rings"))))


def _cell_number(at: Column, level: Column) -> Column:
    """Number of the cell of width 2 ** ``level`` that holds the coordinate (exact: powers of two)."""
    return F.floor(at / F.pow(F.lit(2.0), level))


def store_candidates(stores: DataFrame, cells: DataFrame) -> DataFrame:
    """Each store beside the market cells that hold it, on every level of the quadtree."""
    levels = cells.agg(F.collect_set("level").alias("levels"))
    points = stores.where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))
    points = (with_scalars(points.select("store_id", "x", "y"), levels)
              .select("store_id", "x", "y", F.explode("levels").alias("level"))
              .withColumns({"cx": _cell_number(F.col("x"), F.col("level")),
                            "cy": _cell_number(F.col("y"), F.col("level"))}))
    return points.join(cells, ["level", "cx", "cy"])


def stores_within_long(stores: DataFrame, markets: DataFrame, splits: int = SPLITS) -> DataFrame:
    """One row per (market_id, store_id) with the store strictly inside the market."""
    # Some hundred rows per market, read for their levels and for the join.
    found = store_candidates(stores, materialize(market_cells(markets, splits), "market-cells"))
    return (found.where(F.col("inner") | strictly_inside(F.col("rings"), F.col("x"), F.col("y")))
            .select("market_id", "store_id").distinct())


def stores_within_frame(stores: DataFrame, markets: DataFrame, splits: int = SPLITS) -> DataFrame:
    long = stores_within_long(stores, markets, splits)
    return (long.groupBy("market_id")
            .agg(F.count(F.lit(1)).alias("stores"),
                 F.array_sort(F.collect_list("store_id")).alias("store_ids")))


def stores_within_markets(spark: SparkSession, root: str, *, splits: int = SPLITS) -> DataFrame:
    """Per market: the sorted ids of stores strictly inside its polygon."""
    t = Tables(spark, root)
    return stores_within_frame(t.stores, t.markets, splits)


def stores_within_markets_long(spark: SparkSession, root: str, *, splits: int = SPLITS) -> DataFrame:
    """Long form: one row per (market_id, store_id) inside."""
    t = Tables(spark, root)
    return stores_within_long(t.stores, t.markets, splits)


def markets_in_bounds_frame(markets: DataFrame, applicants: DataFrame,
                            box=(-math.inf, -math.inf, math.inf, math.inf)) -> DataFrame:
    xmin, ymin, xmax, ymax = box
    c = centroids_frame(markets).where(F.col("cx").between(xmin, xmax)
                                       & F.col("cy").between(ymin, ymax))
    counts = applicants.groupBy("market_id").agg(F.count(F.lit(1)).alias("applicants"))
    return (c.join(counts, "market_id", "left")
            .select("market_id", "cx", "cy",
                    F.coalesce(F.col("applicants"), F.lit(0)).cast("long").alias("applicants")))


def markets_in_bounds(spark: SparkSession, root: str, *,
                      box=(-math.inf, -math.inf, math.inf, math.inf)) -> DataFrame:
    """Markets whose centroid lies in ``box`` (xmin, ymin, xmax, ymax; inclusive),
    with their distinct applicants, 0 when none."""
    t = Tables(spark, root)
    return markets_in_bounds_frame(t.markets, t.applicants, box)
