-- Store city names matched to same-state market cities: exact, else substring, else none.
WITH places AS (
  SELECT market_id, name,
         regexp_replace(trim(regexp_replace(regexp_replace(upper(trim(
           regexp_extract(name, '^(.*),[^,]*$', 1))), '\.', '', 'g'), '\s+', ' ', 'g')),
           '^ST ', 'SAINT ') AS m_city,
         upper(trim(regexp_extract(name, ',([^,]*)$', 1))) AS m_state
  FROM markets WHERE name LIKE '%,%'
),
cities AS (
  SELECT DISTINCT
         regexp_replace(trim(regexp_replace(regexp_replace(upper(trim(city)), '\.', '', 'g'),
           '\s+', ' ', 'g')), '^ST ', 'SAINT ') AS city,
         upper(trim(state)) AS state
  FROM stores
),
c AS (
  SELECT c.city, c.state, p.market_id, length(p.name) AS len,
         CASE WHEN p.m_city = c.city THEN 0
              WHEN contains(p.m_city, c.city) OR contains(c.city, p.m_city) THEN 1 END AS tier
  FROM cities c LEFT JOIN places p ON c.state = p.m_state
),
b AS (
  SELECT city, state, tier, market_id,
         row_number() OVER (PARTITION BY city, state ORDER BY tier, len, market_id) AS rn
  FROM c WHERE tier IS NOT NULL
)
SELECT c.city, c.state, b.market_id,
       CASE b.tier WHEN 0 THEN 'exact' WHEN 1 THEN 'substring' ELSE 'none' END AS tier
FROM (SELECT DISTINCT city, state FROM cities) c
LEFT JOIN b ON c.city IS NOT DISTINCT FROM b.city AND c.state IS NOT DISTINCT FROM b.state
           AND b.rn = 1
