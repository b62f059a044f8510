"""The daily funnel job: ordered steps, atomic replacement, retries and skips."""

from __future__ import annotations

from onramp.plans import etl, funnel
from onramp.sources.sinks import published, read_current
from onramp.sources.tables import Tables


def test_daily_run_writes_every_table_and_a_summary(spark, small, scratch):
    out = f"{scratch}/funnel"
    summary = {r.name: r for r in etl.run_daily_funnel(spark, small, out).collect()}
    assert [summary[n].status for n in ("milestones", "weekly_funnel", "variance_report",
                                        "substep_timeline")] == ["succeeded"] * 4
    milestones = read_current(spark, f"{out}/milestones")
    assert "last_updated_at" in milestones.columns
    assert milestones.count() == summary["milestones"].rows_written
    want = funnel.applicant_milestones_frame(Tables(spark, small))
    got = milestones.select(want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A rerun publishes complete new versions; readers see the newest one.
    etl.run_daily_funnel(spark, small, out)
    assert len(published(spark, f"{out}/milestones")) == 2
    assert read_current(spark, f"{out}/weekly_funnel").count() == summary["weekly_funnel"].rows_written
    assert read_current(spark, "%s/run_summary" % out).count() == 4


def test_failed_step_is_retried_then_dependents_are_skipped(spark, scratch):
    calls = {"n": 0}

    def broken():
        calls["n"] += 1
        raise RuntimeError("made-up failure for the test")

    ok = spark.createDataFrame([(1,)], "x int")
    steps = [etl.Step(0, "first", (), broken),
             etl.Step(1, "second", (0,), lambda: ok),
             etl.Step(2, "third", (), lambda: ok)]
    rows = {r.name: (r.status, r.rows_written)
            for r in etl.run_steps(spark, steps, f"{scratch}/job", retries=2).collect()}
    assert calls["n"] == 3
    assert rows == {"first": ("failed", None), "second": ("skipped", None),
                    "third": ("succeeded", 1)}
    assert published(spark, f"{scratch}/job/first") == []


def test_later_tables_of_the_daily_run_equal_the_queries(spark, small, scratch):
    out = f"{scratch}/funnel"
    etl.run_daily_funnel(spark, small, out)
    weekly = read_current(spark, f"{out}/weekly_funnel").drop("last_updated_at")
    query = funnel.weekly_step_funnel(spark, small)
    assert weekly.exceptAll(query).count() == 0 and query.exceptAll(weekly).count() == 0
    got = read_current(spark, f"{out}/substep_timeline").drop("last_updated_at")
    want = funnel.verification_substep_frame(Tables(spark, small))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
