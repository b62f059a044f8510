"""Hold the finance ledger of marketing invoices against the spend that was booked.

Finance exports its ledger as headed CSV.  An invoice may cover several markets, listed in one
field, and its amount belongs to the invoice, not to each of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions.columns import month_start
from onramp.operators.relational import (decimals_to_double, drop_missing, keep_first_zero_rest, normalize_columns,
                                         split_explode)
from onramp.sources.sinks import append_rows
from onramp.sources.tables import read_csv, register_tables

LEDGER_SCHEMA = "`Invoice No` string, `Posting Date` date, `Market IDs` string, Channel string, Amount decimal(18,2)"
# Differences up to this share of the booked amount are rounding and late credits.
TOLERATED_SHARE = 0.01

BOOKED = """
SELECT CAST(trunc(spend_date, 'month') AS DATE) AS month, lower(trim(channel)) AS channel, sum(amount) AS booked
FROM spend WHERE spend_date BETWEEN :first AND :last
GROUP BY ALL
"""


def invoiced_frame(ledger: DataFrame) -> DataFrame:
    """Amount and number of markets invoiced per month and channel."""
    lines = normalize_columns(ledger, {"posting_date": "day", "invoice_no": "invoice", "market_ids": "market"})
    lines = drop_missing(lines, ["day", "amount"]).withColumn("market", F.coalesce("market", F.lit("0")))
    # One row per invoice and market; the amount stays on the first of them.
    shares = split_explode(lines, "market").withColumn("amount", keep_first_zero_rest("amount", ["invoice"], ["market"]))
    return (shares.groupBy(month_start("day").alias("month"), F.lower(F.trim("channel")).alias("channel"))
            .agg(F.count_distinct("market").alias("markets"), F.sum("amount").alias("invoiced")))


def reconcile_ledger(spark: SparkSession, root: str, ledger: str, *, first: dt.date = dt.date(1900, 1, 1),
                     last: dt.date = dt.date(2999, 12, 31), history: str | None = None) -> DataFrame:
    """Invoiced against booked spend per month and channel, for the days from ``first`` to ``last``.

    ``ledger`` is the folder or file of the CSV export.  A month and channel is ``missing`` on the
    side that lacks it, ``open`` when the amounts differ by more than 1 %, else ``settled``.  The
    rows are also added to the table at ``history``, if one is named.
    """
    register_tables(spark, root, ["spend"])
    booked = spark.sql(BOOKED, args={"first": first, "last": last})
    invoices = read_csv(spark, ledger, LEDGER_SCHEMA).where(F.col("Posting Date").between(first, last))
    both = invoiced_frame(invoices).join(booked, ["month", "channel"], "full")
    gap = F.col("invoiced") - F.col("booked")
    status = (F.when(F.col("invoiced").isNull(), "missing in ledger").when(F.col("booked").isNull(), "missing in spend")
              .when(F.abs(gap) > TOLERATED_SHARE * F.abs("booked"), "open").otherwise("settled"))
    rows = decimals_to_double(both.select("month", "channel", "markets", "invoiced", "booked", gap.alias("difference"),
                                          status.alias("status")))
    if history is not None:
        append_rows(rows.withColumn("checked_at", F.current_timestamp()), history)
    return rows
