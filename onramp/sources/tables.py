"""Declared schemas and readers for the marketplace tables.

Every job reads its inputs through :func:`read_table` so that the schema is
declared, never inferred: ids stay integers, ZIP codes stay text and all
timestamps are zone-less UTC (``timestamp_ntz``).  Declaring the schema also
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "applicants": _schema(
        ("applicant_id", T.LongType()), ("worker_id", T.LongType()), ("link", T.StringType()),
        ("applied_date", T.DateType()), ("applied_at", _TS), ("first_job_date", T.DateType()),
        ("phone", T.StringType()), ("age", T.IntegerType()), ("zip", T.StringType()),
        ("market_id", T.IntegerType()), ("country_id", T.IntegerType()), ("channel", T.StringType())),
    "step_events": _schema(
        ("link", T.StringType()), ("event_at", _TS), ("step", T.StringType()), ("os", T.StringType()),
        ("app_version", T.StringType()), ("waitlist_step", T.StringType())),
    "verification_events": _schema(
        ("link", T.StringType()), ("event_at", _TS), ("event_type", T.StringType()),
        ("status", T.StringType()), ("template", T.StringType())),
    "linkage": _schema(
        ("applicant_id", T.LongType()),
        ("deactivated_email", T.IntegerType()), ("deactivated_phone", T.IntegerType()),
        ("deactivated_licence", T.IntegerType()), ("deactivated_id", T.IntegerType()),
        ("shared_email_count", T.IntegerType()), ("shared_phone_count", T.IntegerType()),
        ("shared_licence_count", T.IntegerType()), ("shared_id_count", T.IntegerType()),
        ("continent", T.StringType())),
    "impressions": _schema(
        ("worker_id", T.StringType()), ("event_at", _TS), ("busyness", T.StringType())),
    "shifts": _schema(
        ("shift_id", T.LongType()), ("worker_id", T.LongType()), ("market_id", T.IntegerType()),
        ("check_in", _TS), ("check_out", _TS), ("shift_seconds", T.LongType()),
        ("assigns", T.IntegerType()), ("accepts", T.IntegerType()), ("deliveries", T.IntegerType()),
        ("is_first", T.BooleanType()), ("pay_cents", T.LongType())),
    "assignments": _schema(
        ("shift_id", T.LongType()), ("worker_id", T.LongType()), ("delivery_id", T.LongType()),
        ("created_at", _TS), ("accepted_at", _TS), ("unassigned_at", _TS), ("reason", T.StringType())),
    "deliveries": _schema(
        ("delivery_id", T.LongType()), ("worker_id", T.LongType()), ("store_id", T.LongType()),
        ("market_id", T.IntegerType()), ("active_date", T.DateType()), ("created_at", _TS),
        ("quoted_at", _TS), ("delivered_at", _TS), ("is_valid", T.BooleanType()),
        ("is_pickup", T.BooleanType()), ("fulfillment", T.StringType()), ("subtotal_cents", T.LongType())),
    "stores": _schema(
        ("store_id", T.LongType()), ("name", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("zip", T.StringType()), ("is_test", T.BooleanType()),
        ("prep_seconds", T.IntegerType()), ("x", T.DoubleType()), ("y", T.DoubleType())),
    "spend": _schema(
        ("spend_date", T.DateType()), ("market_id", T.IntegerType()), ("channel", T.StringType()),
        ("subchannel", T.StringType()), ("partner", T.StringType()), ("amount", T.DecimalType(18, 2))),
    "markets": _schema(
        ("market_id", T.IntegerType()), ("name", T.StringType()), ("country_id", T.IntegerType()),
        ("arm", T.StringType()), ("age18plus", T.LongType()), ("age18_24", T.LongType()),
        ("rings", T.ArrayType(T.ArrayType(_POINT)))),
    "forecast_cube": _schema(
        ("active_week", T.DateType()), ("scenario", T.StringType()), ("market_id", T.IntegerType()),
        ("horizon_spend", T.IntegerType()), ("horizon_conv", T.IntegerType()),
        ("horizon_ret", T.IntegerType()), ("spending", T.DoubleType()), ("applicants", T.DoubleType()),
        ("new_workers", T.DoubleType()), ("wad", T.DoubleType()), ("hours", T.DoubleType()),
        ("created_at", _TS)),
    "zip_crosswalk": _schema(
        ("zip", T.StringType()), ("state", T.StringType()), ("market_id", T.LongType()),
        ("override_id", T.LongType())),
    "regional_indicators": _schema(
        ("area", T.StringType()), ("month", T.DateType()), ("indicator", T.StringType()),
        ("value", T.DoubleType())),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register the tables under ``root`` as temporary views named after them,
    each with its declared schema, so they can be queried with ``spark.table``
    or ``spark.sql`` (which takes named parameters such as dates through
    ``args``).  Returns the names registered."""
    names = list(names or SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headed CSV with a declared schema: quoted fields may hold commas, and codes
    declared as strings (ZIP codes, region codes) keep their leading zeros."""
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("mode", "FAILFAST").csv(path))


class Tables:
    """Lazy accessor: ``Tables(spark, root).shifts`` reads ``shifts`` once per object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
