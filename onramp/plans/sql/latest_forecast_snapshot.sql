-- Forecast rows of the newest snapshot (all markets in scope).
SELECT * FROM forecast_cube
WHERE created_at = (SELECT max(created_at) FROM forecast_cube)
