"""Every delivery in its market: the supply it met, its place in the history, its time.

One market holds a fifth of all deliveries, so nothing here puts a market into one
task: running figures are summed per minute first (``running_sums``), percentiles per
bin of values (``exact_percentiles``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.columns import safe_div
from onramp.operators.percentiles import exact_percentiles
from onramp.operators.running import running_sums
from onramp.sources.tables import Tables

# Fulfilment kinds that no courier of the marketplace carries.
NOT_CARRIED = ["virtual", "shipping", "merchant_fleet"]
ALL_MARKETS = 0
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
MICROS_PER_MINUTE = 60_000_000


def is_carried() -> Column:
    """True for a valid delivery that a courier brought to the customer."""
    return (F.col("is_valid") & ~F.col("is_pickup")
            & ~F.coalesce(F.col("fulfillment").isin(NOT_CARRIED), F.lit(False)))


def micros_between(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def shift_cover(shifts: DataFrame) -> DataFrame:
    """Stretches (``start``, ``end``) of each worker on shift in a market, without overlap.

    A shift only adds the time that the worker's earlier ones leave uncovered.  Open
    shifts and those that end before they start cover nothing.
    """
    earlier = (Window.partitionBy("market_id", "worker_id").orderBy("check_in", "check_out")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (shifts.where("check_in < check_out")
            .withColumn("start", F.greatest("check_in", F.max("check_out").over(earlier)))
            .where("start < check_out")
            .select("market_id", "worker_id", "start", F.col("check_out").alias("end")))


def supply_load_frame(deliveries: DataFrame, shifts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Workers on shift and other open deliveries in the market as each delivery is ordered.

    A sweep over time: a shift adds a worker at its start and takes one away at its end,
    a delivery is open from its order until it is delivered, and each order reads the
    sums up to its own moment.  ``keep`` names further delivery columns to return.
    """
    turns = shift_cover(shifts).select("market_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("workers")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("workers")))))
    opens = F.coalesce(F.col("created_at") < F.col("delivered_at"), F.lit(False))
    orders = deliveries.select("market_id", F.col("created_at").alias("at"), opens.cast("int").alias("open"),
                               "delivery_id", *keep)
    closed = deliveries.where(opens).select("market_id", F.col("delivered_at").alias("at"),
                                            F.lit(-1).alias("open"))
    events = (orders.unionByName(closed, allowMissingColumns=True)
              .unionByName(turns, allowMissingColumns=True))
    swept = running_sums(events, F.date_trunc("minute", "at"), ["at"], ["workers", "open"],
                         {"market": ["market_id"]})
    others = F.col("market_open") - F.col("open")
    return (swept.where("delivery_id is not null")
            .select("delivery_id", "market_id", F.col("at").alias("created_at"),
                    F.col("market_workers").alias("workers"), others.alias("open_deliveries"), *keep)
            .withColumn("load", safe_div("open_deliveries", "workers")))


def delivery_supply_load(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: workers on shift in its market, other deliveries under way there
    when it was ordered, and how many of those there were per worker."""
    t = Tables(spark, root)
    return supply_load_frame(t.deliveries, t.shifts)


def running_totals_frame(deliveries: DataFrame) -> DataFrame:
    """Number, sales and workers so far of each valid delivery, in its market and overall.

    A worker counts from their first delivery on, so workers so far are a running sum of
    first deliveries.  Those come from one aggregate and enter the sums as rows of their own
    at the same place in the order.
    """
    valid = deliveries.where("is_valid")
    order = ["created_at", "delivery_id"]
    place = F.struct(*order)
    debuts = (valid.where("worker_id is not null").groupBy("worker_id", "market_id")
              .agg(F.min(place).alias("first")))
    overall = F.min("first").over(Window.partitionBy("worker_id"))
    debuts = debuts.select("market_id", "first.*", F.lit(1).alias("workers"),
                           (F.col("first") == overall).cast("int").alias("new_workers"))
    rows = valid.select("market_id", *order, F.lit(1).alias("number"), F.col("subtotal_cents").alias("cents"))
    sums = running_sums(rows.unionByName(debuts, allowMissingColumns=True),
                        F.date_trunc("minute", "created_at"), order,
                        ["number", "cents", "workers", "new_workers"], {"market": ["market_id"], "total": []})
    return sums.where("number is not null").select(
        "delivery_id", "market_id", "created_at", "market_number", "market_cents", "market_workers",
        "total_number", "total_cents", F.col("total_new_workers").alias("total_workers"))


def delivery_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each valid delivery's number, with sales and distinct workers up to it, within its
    market and in the whole business."""
    return running_totals_frame(Tables(spark, root).deliveries)


def time_percentiles_frame(deliveries: DataFrame) -> DataFrame:
    """Quartiles and slowest tenth of duration and lateness in minutes, per market and overall."""
    times = deliveries.where(is_carried()).select("market_id", F.inline(F.array(
        F.struct(F.lit("duration").alias("measure"), micros_between("created_at", "delivered_at").alias("micros")),
        F.struct(F.lit("lateness").alias("measure"), micros_between("quoted_at", "delivered_at").alias("micros")))))
    found = exact_percentiles(times, "micros", ["market_id", "measure"], list(SHARES.values()),
                              total=("market_id", ALL_MARKETS))
    return found.select("market_id", "measure", "n",
                        *[(F.col("percentiles")[i] / MICROS_PER_MINUTE).alias(name)
                          for i, name in enumerate(SHARES)])


def delivery_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How long deliveries take and how late they come per market (0: all markets), as
    exact percentiles in minutes."""
    return time_percentiles_frame(Tables(spark, root).deliveries)
