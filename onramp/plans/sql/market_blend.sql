-- Spend-weighted marginal costs per scenario over markets never negative nor above 120 an hour.
WITH m AS @include(marginal_cost),
bad AS (SELECT market_id FROM m WHERE m_applicants < 0 OR m_new_workers < 0 OR m_hours / 1.2 > 120)
SELECT scenario, count(DISTINCT market_id) AS markets, sum(m_new_workers * spend) / nullif(sum(spend), 0) AS m_new_workers,
       sum(m_wad * spend) / nullif(sum(spend), 0) AS m_wad, sum(m_hours * spend) / nullif(sum(spend), 0) AS m_hours
FROM m WHERE market_id <> 0 AND market_id NOT IN (SELECT market_id FROM bad)
GROUP BY scenario
