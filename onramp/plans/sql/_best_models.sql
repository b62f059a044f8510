-- Fitting data and each market's selected model, for prediction and inversion.
SELECT b.*, r.lo, r.hi, r.mean_y
FROM @include(best_curve_selection) b
JOIN (
  SELECT market_id, min(CAST(paid_spend AS DOUBLE)) AS lo, max(CAST(paid_spend AS DOUBLE)) AS hi,
         avg(cpa) AS mean_y
  FROM @include(acquisition_cost_weekly) acq
  WHERE paid_spend IS NOT NULL AND cpa IS NOT NULL AND isfinite(cpa)
  GROUP BY market_id
) r ON b.market_id = r.market_id
