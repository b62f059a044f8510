"""Hand-worked cases for the general table operators and the CSV and append I/O."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onramp.operators import relational as R
from onramp.sources.sinks import append_rows, read_current, replace_table
from onramp.sources.tables import read_csv


def test_decimals_to_double_and_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Market Id` int, `Total  Spend` int").select(
        "Market Id", F.col("Total  Spend").cast("decimal(10,2)").alias("Total  Spend"))
    out = R.normalize_columns(R.decimals_to_double(df), {"market_id": "market"})
    assert out.columns == ["market", "total_spend"]
    assert dict(out.dtypes)["total_spend"] == "double"


def test_drop_missing_finite(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    assert R.drop_missing(df, "x").count() == 3
    assert [r.x for r in R.drop_missing(df, ["x"], require_finite=True).collect()] == [1.0]


def test_split_explode_trims_and_drops_blanks(spark):
    df = spark.createDataFrame([(1, " 02139, 02140 ,,"), (2, None)], "id int, zips string")
    assert [(r.id, r.zips) for r in R.split_explode(df, "zips").collect()] == [
        (1, "02139"), (1, "02140")]


def test_weighted_mean_counts_weight_of_null_values(spark):
    df = spark.createDataFrame([(10.0, 1.0), (None, 1.0), (40.0, 2.0)], "v double, w double")
    assert df.agg(R.weighted_mean("v", "w")).first()[0] == pytest.approx(90.0 / 4.0)


def test_with_total_adds_pooled_rows(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, "a", 3), (1, "b", 5)], "m int, k string, n long")
    got = sorted(tuple(r) for r in R.with_total(df, "m", 0, ["n"]).collect())
    assert got == [(0, "a", 5), (0, "b", 5), (1, "a", 2), (1, "b", 5), (2, "a", 3)]


def test_average_rank_share_and_quantile_bins(spark):
    df = spark.createDataFrame([(1, float(x), y) for x, y in
                                zip(range(10), [5, 5, 1, 2, 3, 4, 6, 7, 8, 9])],
                               "m int, x double, y int")
    binned = R.quantile_bins(df, "x", 2, ["m"])
    # Edges at 0, 4.5 and 9: x <= 4.5 is bin 0, above it bin 1.
    assert {r.x: r.bin for r in binned.collect()} == {float(i): int(i > 4.5) for i in range(10)}
    shares = {r.x: r.rank_share for r in R.average_rank_share(binned, "y", ["m", "bin"]).collect()}
    assert shares[0.0] == pytest.approx(4.5 / 5) and shares[2.0] == pytest.approx(1 / 5)


def test_pct_change_and_keep_first_zero_rest(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, 0.0), (1, 3, 15.0), (1, 4, 5.0)],
                               "m int, t int, v double")
    out = df.select("t", R.pct_change("v", 2, ["m"], "t").alias("p"),
                    R.keep_first_zero_rest("v", ["m"], ["t"]).alias("k")).orderBy("t").collect()
    assert [r.p for r in out] == [None, None, pytest.approx(0.5), None]
    assert [r.k for r in out] == [10.0, 0.0, 0.0, 0.0]


def test_streak_columns(spark):
    vals = [10.0, 9.0, 7.0, 7.0, 6.0]
    df = spark.createDataFrame([(i, v, i > 0 and v < vals[i - 1]) for i, v in enumerate(vals)],
                               "t int, v double, down boolean")
    out = R.streak_columns(df, "down", [], "t", "v").orderBy("t").collect()
    assert [r.streak for r in out] == [0, 1, 2, 0, 1]
    assert [r.base for r in out] == [10.0, 10.0, 10.0, 7.0, 7.0]


def test_read_csv_keeps_quoted_commas_and_leading_zeros(spark, scratch):
    path = f"{scratch}/places.csv"
    with open(path, "w") as f:
        f.write('zip,name\n02139,"Cambridge, MA"\n')
    row = read_csv(spark, path, "zip string, name string").first()
    assert (row.zip, row.name) == ("02139", "Cambridge, MA")


def test_appended_rows_continue_the_newest_version(spark, scratch):
    table = f"{scratch}/holidays"
    first = spark.createDataFrame([(dt.date(2024, 1, 1), "New Year's Day")], "d date, name string")
    second = spark.createDataFrame([("Independence Day", dt.date(2024, 7, 4)), ("Made-up Day", None)],
                                   "name string, d date")

    def names() -> list[str]:
        return sorted(r.name for r in read_current(spark, table).collect())

    assert append_rows(first, table) == 1 and append_rows(second, table) == 2
    assert names() == ["Independence Day", "Made-up Day", "New Year's Day"]
    replace_table(first, table, stamp=False)
    assert names() == ["New Year's Day"]
    assert append_rows(second, table) == 2 and len(names()) == 3


def test_registered_tables_answer_parameterised_sql(spark, small):
    from onramp.sources.tables import register_tables
    register_tables(spark, small, ["applicants"])
    n = spark.sql("SELECT count(*) FROM applicants WHERE applied_date >= :since",
                  args={"since": dt.date(2024, 1, 1)}).first()[0]
    assert n == spark.table("applicants").where(F.col("applied_date") >= dt.date(2024, 1, 1)).count()
    assert dict(spark.table("applicants").dtypes)["applied_at"] == "timestamp_ntz"


def test_with_scalars_attaches_one_row_and_refuses_more(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    from onramp.operators.scalars import with_scalars
    df = spark.createDataFrame([(1,), (2,)], "id int")
    one = df.agg(F.max("id").alias("top"), F.min("id").alias("low"))
    assert [(r.id, r.top, r.low) for r in with_scalars(df, one).orderBy("id").collect()] == [
        (1, 2, 1), (2, 2, 1)]
    empty = one.where(F.lit(False))
    assert {r.top for r in with_scalars(df, empty).collect()} == {None}
    with pytest.raises((PySparkException, Py4JJavaError)):
        with_scalars(df, df.withColumnRenamed("id", "x")).collect()


def test_ledger_is_reconciled_with_booked_spend(spark, scratch):
    from onramp.plans.ledger import reconcile_ledger
    # A made-up ledger: an invoice over two markets, one without markets, one without an amount.
    with open(f"{scratch}/ledger.csv", "w") as f:
        f.write("Invoice No,Posting Date,Market IDs,Channel,Amount\n"
                'A1,2024-05-02,"3, 17",Display ,100.00\nA2,2024-05-09,,display,50.00\n'
                "A3,2024-05-09,4,display,\nA4,2024-05-20,3,affiliate,10.00\nA5,2024-07-01,3,display,7.00\n")
    day = dt.date(2024, 5, 3)
    booked = [(day, 3, "display", 60.0), (day, 17, "DISPLAY ", 91.0), (day, 3, "affiliate", 8.0), (day, 3, "radio", 5.0)]
    (spark.createDataFrame(booked, "spend_date date, market_id int, channel string, amount double")
     .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
     .withColumns({"subchannel": F.lit(None).cast("string"), "partner": F.lit(None).cast("string")})
     .write.parquet(f"{scratch}/spend.parquet"))
    got = reconcile_ledger(spark, scratch, f"{scratch}/ledger.csv", last=dt.date(2024, 6, 30), history=f"{scratch}/checks")
    assert {r.channel: tuple(r)[2:] for r in got.collect()} == {
        "display": (3, 150.0, 151.0, -1.0, "settled"), "affiliate": (1, 10.0, 8.0, 2.0, "open"),
        "radio": (None, None, 5.0, None, "missing in ledger")}
    assert read_current(spark, f"{scratch}/checks").count() == 3
