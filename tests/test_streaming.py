"""The streamed milestone table equals the batch one, across a stop and restart."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from onramp.plans import funnel
from onramp.streaming.milestones import STREAM_COLUMNS, run_milestones_stream


def _split(spark, src: str, dest: Path, parts: int) -> list[Path]:
    """Write ``src`` as ``parts`` files in random row order; return them."""
    spark.read.parquet(src).orderBy(F.rand(7)).repartition(parts).write.parquet(str(dest))
    return sorted(dest.glob("part-*.parquet"))


def _earlier_tables(spark, src: str, dest: Path) -> str:
    """Applicants and shifts as they were before some were added and first jobs began."""
    (spark.read.parquet(f"{src}/applicants.parquet").where("applicant_id % 3 <> 0")
     .withColumn("first_job_date", F.lit(None).cast("date")).write.parquet(str(dest / "applicants.parquet")))
    (spark.read.parquet(f"{src}/shifts.parquet").where("shift_id % 2 = 0")
     .write.parquet(str(dest / "shifts.parquet")))
    return str(dest)


def test_stream_with_restart_and_repeats_equals_batch(spark, small, scratch):
    work = Path(scratch)
    files = {}
    for name in ("step_events", "verification_events"):
        files[name] = _split(spark, f"{small}/{name}.parquet", work / f"{name}_all", 4)
        (work / name).mkdir()
        for f in files[name][:2]:
            shutil.copy(f, work / name / f.name)
    table, checkpoint = str(work / "table"), str(work / "checkpoint")
    kwargs = dict(step_path=str(work / "step_events"),
                  verification_path=str(work / "verification_events"), max_files=1, compact_after=2)
    before = _earlier_tables(spark, small, work / "before")
    run_milestones_stream(spark, before, table, checkpoint, **kwargs)
    # The rest arrives late, together with a file delivered twice under a new name.
    for name in ("step_events", "verification_events"):
        for f in files[name][2:]:
            shutil.copy(f, work / name / f.name)
        shutil.copy(files[name][0], work / name / f"again-{files[name][0].name}")
    got = run_milestones_stream(spark, small, table, checkpoint, **kwargs).select(*STREAM_COLUMNS)
    # Each batch stores the links it changed, not the whole table.
    links = spark.read.parquet(f"{small}/applicants.parquet").select("link").distinct().count()
    sizes = [spark.read.parquet(str(f)).count() for f in (work / "table_links").glob("v=*") if "_all" not in f.name]
    assert len(sizes) > 4 and min(sizes) < links
    want = funnel.applicant_milestones(spark, small).select(*STREAM_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
