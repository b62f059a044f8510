-- Runs of week-on-week declines per metric and the fall since the week before each run.
WITH v AS @include(rate_variances),
g AS (
  SELECT week, metric, value, wow_decline,
         sum(CASE WHEN wow_decline THEN 0 ELSE 1 END)
           OVER (PARTITION BY metric ORDER BY week ROWS UNBOUNDED PRECEDING) AS grp
  FROM v
),
s AS (
  SELECT week, metric, value,
         CAST(row_number() OVER (PARTITION BY metric, grp ORDER BY week) - 1 AS INTEGER) AS streak,
         first_value(value) OVER (PARTITION BY metric, grp ORDER BY week) AS base
  FROM g
)
SELECT week, metric, value, streak,
       CASE WHEN streak > 0 THEN value - base ELSE 0.0 END AS fall,
       CASE WHEN base = 0 THEN NULL
            ELSE (CASE WHEN streak > 0 THEN value - base ELSE 0.0 END) / base END AS fall_rel
FROM s
