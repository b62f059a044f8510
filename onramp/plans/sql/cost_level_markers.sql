-- Lowest-spend scenario at each marginal cost per worker-week level, rounded half to even.
WITH m AS @include(marginal_cost),
l AS (
  SELECT market_id, spend, m_wad, round_even(m_wad / 10.0, 0) * 10.0 AS level FROM m
)
SELECT market_id, level, arg_min(spend, (spend, m_wad)) AS spend, arg_min(m_wad, (spend, m_wad)) AS m_wad
FROM l WHERE level IS NOT NULL GROUP BY market_id, level
