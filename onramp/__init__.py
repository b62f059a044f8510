"""Growth analytics for a courier marketplace, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - table readers with declared schemas, sinks that replace tables whole.
* ``functions`` - column expressions (safe division, local time, period starts, ...).
* ``operators`` - reusable DataFrame operators (first/last by time, streaks, ranks, ...).
* ``plans``     - the analyses: funnel ETL, shifts, experiments, cohorts and cost
  curves, regional panels and regressions, geometry.
* ``streaming`` - the continuously maintained milestone table.
"""

__all__ = ["session"]
