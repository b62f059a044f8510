"""The daily funnel job: four steps, each replacing its table whole.

Step 0 builds the milestone table from the event logs; step 1 reads that
published table and writes the weekly funnel; step 2 reads the weekly funnel
and writes the variance report; step 3 (the identity-verification sub-step
timeline) reads the milestone table for its gate and the verification log,
and does not wait for steps 1 and 2.  Each step's table is written to a fresh
version folder and published atomically (``onramp.sources.sinks``), so a
reader never sees a partial table and a rerun - also after a stop part-way -
simply publishes complete new versions.  A failing step is retried; steps
whose input step did not succeed are skipped.  The run summary is itself
written as a table.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions.columns import LOCAL_TZ
from onramp.plans import funnel, variance
from onramp.sources.sinks import read_current, replace_table, scratch_path
from onramp.sources.tables import Tables

LOG = logging.getLogger(__name__)

RETRIES = 5


@dataclass
class Step:
    number: int
    name: str
    depends_on: tuple[int, ...]
    build: Callable[[], DataFrame]


def daily_steps(spark: SparkSession, root: str, out: str, as_of=None, tz: str = LOCAL_TZ,
                templates=None) -> list[Step]:
    t = Tables(spark, root)
    as_of = funnel.resolve_as_of(t.applicants, as_of)

    def milestones() -> DataFrame:
        # With each applicant's market, phone and waitlist flags, so that no later step
        # reads the applicants or the step events again.
        return funnel.milestones_frame(t, tz, templates)

    def weekly() -> DataFrame:
        m = read_current(spark, f"{out}/milestones").drop("last_updated_at")
        return funnel.weekly_step_funnel_frame(funnel.profile_of_milestones(m, m, t.linkage), as_of)

    def report() -> DataFrame:
        rows = read_current(spark, f"{out}/weekly_funnel").drop("last_updated_at")
        return variance.report_frame(variance.Report(rows, as_of))

    def substeps() -> DataFrame:
        # The gate (a backfilled idv_rendered) comes from the milestone table
        # step 0 published, so the event logs are not aggregated a second time.
        m = read_current(spark, f"{out}/milestones").drop("last_updated_at")
        return funnel.substep_timeline_frame(m, t.verification_events, tz, templates)

    return [Step(0, "milestones", (), milestones),
            Step(1, "weekly_funnel", (0,), weekly),
            Step(2, "variance_report", (1,), report),
            Step(3, "substep_timeline", (0,), substeps)]


def run_steps(spark: SparkSession, steps: list[Step], out: str, retries: int = RETRIES,
              wait_seconds: float = 0.0) -> DataFrame:
    """Run steps in order with retries and skips; returns and writes the summary."""
    status: dict[int, str] = {}
    rows = []
    for step in steps:
        if any(status.get(d) != "succeeded" for d in step.depends_on):
            status[step.number] = "skipped"
            rows.append((step.number, step.name, "skipped", None))
            continue
        written = None
        for attempt in range(retries + 1):
            try:
                written = replace_table(step.build(), f"{out}/{step.name}")
                break
            except Exception:
                LOG.exception("step %s (%s), attempt %s, failed", step.number, step.name, attempt + 1)
                if attempt == retries:
                    break
                time.sleep(wait_seconds)
        status[step.number] = "succeeded" if written is not None else "failed"
        rows.append((step.number, step.name, status[step.number], written))
    summary = spark.createDataFrame(
        rows, "step int, name string, status string, rows_written bigint")
    replace_table(summary, f"{out}/run_summary")
    return summary


def run_daily_funnel(spark: SparkSession, root: str, out: str, *, as_of=None,
                     retries: int = RETRIES, wait_seconds: float = 0.0) -> DataFrame:
    """Run the four daily steps, writing each table under ``out``."""
    return run_steps(spark, daily_steps(spark, root, out, as_of), out, retries, wait_seconds)


def daily_funnel_run(spark: SparkSession, root: str, *, out: str | None = None, as_of=None,
                     retries: int = RETRIES) -> DataFrame:
    """Entry point of the daily funnel job; output goes under ``out`` (default: a
    new folder under the session's shared checkpoint folder)."""
    out = out or scratch_path(spark, "daily_funnel")
    return run_daily_funnel(spark, root, out, as_of=as_of, retries=retries).select(
        "step", "name", "status", "rows_written").orderBy(F.col("step"))
