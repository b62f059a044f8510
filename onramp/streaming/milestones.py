"""The milestone table maintained continuously from the event streams.

``step_events`` and ``verification_events`` are read as Structured Streaming
sources and unioned into one stream of per-link facts.  A streaming aggregate
keyed by link keeps, in Spark's checkpointed state store, exactly the
aggregates the batch job computes (earliest time per step, first/last device,
latest verification status).  These are order-insensitive and idempotent, so
late, out-of-order and repeated events give the same state as one batch run.

Every micro-batch emits the links whose aggregates changed (``update`` mode)
and appends only those to a table of link states, as one version named by its
batch id; a batch that is re-run after a restart finds its version already
published and skips it, so recovery neither loses nor double counts anything.
Each run then joins the latest state of every link to the current
``applicants`` and ``shifts`` and replaces the milestone table, so applicants,
shifts and first jobs that were added between runs appear too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onramp.functions.columns import LOCAL_TZ, to_local
from onramp.operators.joins import left_join_nullable
from onramp.plans import funnel
from onramp.sources.sinks import hadoop_fs, publish_table, published, scratch_path, write_version
from onramp.sources.tables import SCHEMAS, Tables, table_path

STREAM_COLUMNS = ["applicant_id", "link", "device_type", "vehicle_rendered", "idv_approved",
                  "bgc_submitted", "account_activated", "first_shift_check_in"]
COMPACT_AFTER = 50
SNAPSHOT = "_all"  # sorts after the batch of the same number


def event_stream(spark: SparkSession, step_path: str, verification_path: str,
                 max_files: int | None = None) -> DataFrame:
    """Both event logs as one stream of (link, event_at, kind, ...) rows."""
    def read(path: str, name: str) -> DataFrame:
        r = spark.readStream.schema(SCHEMAS[name])
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        fs, hpath = hadoop_fs(spark, path)
        if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
            # A table stored as one file: watch its folder for that file name.
            return r.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
        return r.parquet(path)

    steps = read(step_path, "step_events").select(
        "link", "event_at", F.lit("step").alias("kind"), "step", "os", "app_version",
        "waitlist_step", F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("template"))
    checks = read(verification_path, "verification_events").select(
        "link", "event_at", F.lit("verification").alias("kind"),
        F.lit(None).cast("string").alias("step"), F.lit(None).cast("string").alias("os"),
        F.lit(None).cast("string").alias("app_version"),
        F.lit(None).cast("string").alias("waitlist_step"), "status", "template")
    return steps.unionByName(checks).where(F.col("link").isNotNull())


def link_state(events: DataFrame, templates=None) -> DataFrame:
    """Per-link aggregates matching the batch milestone job."""
    step = F.col("step")
    is_step = F.col("kind") == "step"
    submitted = is_step & (step == "vehicle_submitted") & F.col("os").isNotNull()
    allowed = (F.col("kind") == "verification") & funnel.template_filter(templates)
    pair = F.struct(F.col("event_at").alias("t"), F.col("status").alias("v"))
    aggs = [F.min(F.when(is_step & (step == s), F.col("event_at"))).alias(s)
            for s in funnel.STEP_MILESTONES + [funnel.INTL_BGC_STEP]]
    aggs += [
        F.min(F.when(submitted, F.struct(F.col("event_at").alias("t"), F.col("os").alias("v"))))
        .alias("os_min"),
        F.max(F.when(submitted, F.struct(F.col("event_at").alias("t"), F.col("os").alias("v"))))
        .alias("os_max"),
        F.min(F.when(submitted, F.struct(F.col("event_at").alias("t"),
                                         F.col("app_version").alias("v")))).alias("ver_min"),
        F.max(F.when(submitted, F.struct(F.col("event_at").alias("t"),
                                         F.col("app_version").alias("v")))).alias("ver_max"),
        F.max(submitted).alias("has_device"),
        F.max(F.when(allowed, pair)).alias("last_status"),
    ]
    return events.groupBy("link").agg(*aggs)


def milestone_rows(state: DataFrame, applicants: DataFrame, shifts: DataFrame,
                   tz: str = LOCAL_TZ) -> DataFrame:
    """One backfilled milestone row per applicant, also for those without a link state."""
    s = state.select(
        "link", *funnel.STEP_MILESTONES, funnel.INTL_BGC_STEP,
        F.col("os_min.v").alias("os_first"), F.col("os_max.v").alias("os_last"),
        F.col("ver_min.v").alias("version_first"), F.col("ver_max.v").alias("version_last"),
        "has_device",
        F.when(F.col("last_status.v") == "approved", F.col("last_status.t")).alias("approved_at"))
    a = applicants.select("applicant_id", "worker_id", "link", "applied_date", "first_job_date")
    j = a.join(s, "link", "left")
    j = left_join_nullable(j, funnel.first_check_ins(shifts), "worker_id", "applicant_id")
    return funnel.backfill_next(_milestone_columns(j, tz), funnel.MILESTONES + ["first_job"])


def _milestone_columns(j: DataFrame, tz: str) -> DataFrame:
    cols = [F.col("applicant_id"), F.col("link"),
            F.when(F.col("has_device"),
                   funnel.device_type_expr(F.col("os_first"), F.col("os_last")))
             .alias("device_type")]
    for m in funnel.MILESTONES:
        if m == "bgc_submitted":
            src = F.coalesce(F.col("bgc_submitted"), F.col(funnel.INTL_BGC_STEP))
        elif m == "idv_approved":
            src = F.col("approved_at")
        elif m == "first_shift_check_in":
            src = F.col("first_check_in_utc")
        else:
            src = F.col(m)
        cols.append(to_local(src, tz).alias(m))
    cols.append(F.col("first_job_date").cast("timestamp_ntz").alias("first_job"))
    return j.select(*cols)


def _version(batch_id: int) -> str:
    return f"v={batch_id + 1:012d}"


def append_states(state: DataFrame, batch_id: int, states: str) -> None:
    """Publish the changed link states of one batch, once."""
    version = _version(batch_id)
    if not any(p.startswith(version + ".") for p in published(state.sparkSession, states)):
        write_version(state.withColumn("batch", F.lit(batch_id).cast("long")), states, version)


def latest_states(spark: SparkSession, states: str, schema: StructType,
                  compact_after: int = COMPACT_AFTER) -> DataFrame:
    """The latest state of every link: the last snapshot and the batches since.

    More than ``compact_after`` versions are merged into a new snapshot.
    """
    names = published(spark, states)
    if not names:
        return spark.createDataFrame([], schema)
    snapshots = [i for i, name in enumerate(names) if SNAPSHOT in name]
    names = names[snapshots[-1] if snapshots else 0:]
    rows = spark.read.parquet(*[f"{states}/{name}" for name in names])
    if len(names) > 1:
        rows = (rows.groupBy("link").agg(F.max_by(F.struct(*rows.columns), "batch").alias("last"))
                .select("last.*"))
    if len(names) > compact_after:
        folder = write_version(rows, states, names[-1].split(".")[0] + SNAPSHOT)
        rows = spark.read.parquet(f"{states}/{folder}")
    return rows.drop("batch")


def run_milestones_stream(spark: SparkSession, root: str, table: str, checkpoint: str, *,
                          step_path: str | None = None, verification_path: str | None = None,
                          max_files: int | None = None, tz: str = LOCAL_TZ, templates=None,
                          compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Consume all available events (``availableNow``) and refresh the milestone table.

    Restartable: progress lives under ``checkpoint``, the link states in
    ``<table>_links``, the result under ``table``.  Returns the current milestone
    table.
    """
    states = f"{table}_links"
    events = event_stream(spark, step_path or table_path(root, "step_events"),
                          verification_path or table_path(root, "verification_events"),
                          max_files)
    changes = link_state(events, templates)
    query = (changes.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: append_states(df, batch_id, states))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    t = Tables(spark, root)
    latest = latest_states(spark, states, changes.schema, compact_after)
    return publish_table(milestone_rows(latest, t.applicants, t.shifts, tz), table)


def milestones_stream(spark: SparkSession, root: str, *, out: str | None = None) -> DataFrame:
    """The continuously maintained milestone table after consuming all events."""
    out = out or scratch_path(spark, "milestones_stream")
    table = run_milestones_stream(spark, root, f"{out}/table", f"{out}/checkpoint")
    return table.select(*STREAM_COLUMNS)
