-- Each store's market by normalised city and state of the 'City, ST' market name.
WITH places AS (
  SELECT market_id,
         regexp_replace(trim(regexp_replace(regexp_replace(upper(trim(
           regexp_extract(name, '^(.*),[^,]*$', 1))), '\.', '', 'g'), '\s+', ' ', 'g')),
           '^ST ', 'SAINT ') AS city,
         upper(trim(regexp_extract(name, ',([^,]*)$', 1))) AS state
  FROM markets WHERE name LIKE '%,%'
),
best AS (SELECT city, state, min(market_id) AS market_id FROM places GROUP BY city, state),
s AS (
  SELECT store_id, is_test,
         regexp_replace(trim(regexp_replace(regexp_replace(upper(trim(city)), '\.', '', 'g'),
           '\s+', ' ', 'g')), '^ST ', 'SAINT ') AS city,
         upper(trim(state)) AS state
  FROM stores
)
SELECT s.store_id, s.is_test, b.market_id, b.market_id IS NOT NULL AS mapped
FROM s LEFT JOIN best b ON s.city = b.city AND s.state = b.state
