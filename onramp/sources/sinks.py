"""Sinks that replace a table or export whole, never leaving a partial result visible.

A table lives in a folder holding one sub-folder per written version and a
``_published`` folder of markers.  A write goes to a fresh version folder
first; only when it has fully succeeded is its marker created, by an atomic
file-system rename.  Readers take the newest published version, so they see
either the old table or the new one.  A failed or interrupted run leaves at most an
unreferenced version folder, and a rerun simply writes a newer one.  Old
versions are kept (they are the rollback); removing them is an operator's
retention decision, not something the jobs do.

All paths go through Hadoop's ``FileSystem`` API, so the same code works on a
local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "_published"
# Part of the name of a version that holds only the rows added to the version before it.
CONTINUES = "-more"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh temporary folder, which is
    then set as its checkpoint folder; a cluster session must name one.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = jdir.get() if jdir.isDefined() else None
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    current = tempfile.mkdtemp(prefix="onramp-checkpoints-")
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}/run-{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write an intermediate as Parquet under the shared folder and read it back.

    Cuts the lineage: every later use reads the written rows instead of
    re-running the plan that produced them (the plan runs once, for the
    write), and a lost executor cannot force that plan to run again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _publish(spark: SparkSession, table: str, folder: str) -> None:
    """Publish version folder ``folder`` by creating its marker under ``_published``.

    The marker is written under a hidden name and renamed into place, so it
    appears atomically; nothing is ever overwritten or deleted.
    """
    fs, _ = hadoop_fs(spark, table)
    fs.mkdirs(_jpath(spark, f"{table}/{PUBLISHED}"))
    tmp = _jpath(spark, f"{table}/{PUBLISHED}/.{folder}.tmp")
    out = fs.create(tmp, False)
    out.close()
    if not fs.rename(tmp, _jpath(spark, f"{table}/{PUBLISHED}/{folder}")):
        raise RuntimeError(f"could not publish {folder} of {table}")


def published(spark: SparkSession, table: str) -> list[str]:
    """Published version folders of ``table``, oldest first (names sort by version)."""
    fs, _ = hadoop_fs(spark, table)
    markers = _jpath(spark, f"{table}/{PUBLISHED}")
    if not fs.exists(markers):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(markers)]
    return sorted(n for n in names if n.startswith("v="))


def current_version(spark: SparkSession, table: str) -> str | None:
    """Newest published version folder of ``table``."""
    names = published(spark, table)
    return names[-1] if names else None


def write_version(df: DataFrame, table: str, version: str, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` into a fresh folder for ``version`` and publish it.

    The folder name carries a random suffix, so a write interrupted part-way
    leaves an orphan folder that is never published and never reused.
    """
    folder = f"{version}.{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(f"{table}/{folder}")
    _publish(df.sparkSession, table, folder)
    return folder


def replace_table(df: DataFrame, table: str, stamp: bool = True, fmt: str = "parquet",
                  options: dict | None = None) -> int:
    """Write ``df`` as the new version of ``table`` and publish it atomically.

    With ``stamp`` a ``last_updated_at`` column records when the table was built.
    Returns the number of rows written, counted while writing (an observed
    metric of the write's own tasks) rather than by reading the table again.
    """
    if stamp and "last_updated_at" not in df.columns:
        df = df.withColumn("last_updated_at", F.current_timestamp().cast("timestamp_ntz"))
    rows = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    observed = df.observe(rows, F.count(F.lit(1)).alias("rows"))
    version = f"v={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    write_version(observed, table, version, fmt, options)
    return int(rows.get["rows"])


def append_rows(df: DataFrame, table: str) -> int:
    """Add ``df``'s rows to ``table``, creating it on first use.

    Only the new rows are written: they become a version that continues the one before it,
    published like any other, so readers see the whole append or nothing of it.  Returns the
    number of rows added.
    """
    spark = df.sparkSession
    if current_version(spark, table) is not None:
        df = df.select(read_current(spark, table).columns)
    rows = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    version = f"v={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}{CONTINUES}"
    write_version(df.observe(rows, F.count(F.lit(1)).alias("rows")), table, version)
    return int(rows.get["rows"])


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with ``df`` (stamped with ``last_updated_at``) and return
    the rows as written, without the stamp."""
    spark = df.sparkSession
    replace_table(df, table)
    return read_current(spark, table).drop("last_updated_at")


def read_current(spark: SparkSession, table: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """The live rows of a table: its newest whole version and what was added since."""
    names = published(spark, table)
    if not names:
        raise FileNotFoundError(f"no published version of {table}")
    whole = max((i for i, name in enumerate(names) if CONTINUES not in name), default=0)
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load([f"{table}/{name}" for name in names[whole:]])


CSV_OPTIONS = {"header": "true"}


def write_csv(df: DataFrame, path: str) -> int:
    """Headed CSV export, published like a table so the previous export is replaced whole."""
    return replace_table(df, path, stamp=False, fmt="csv", options=CSV_OPTIONS)
