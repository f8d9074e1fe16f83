WITH newest AS (
    SELECT result_id FROM placed_runs
    WHERE model_type = 'inNum' AND granule = 'ten' AND len(forecast_values) > 0
    QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY issued_at DESC, result_id DESC) = 1
),
residuals AS (
    SELECT station_code, step, count(*) AS n, list(total - num ORDER BY total - num) AS sorted
    FROM run_steps ANTI JOIN newest USING (result_id) JOIN totals USING (model_type, granule, station_code, s_time)
    WHERE model_type = 'inNum' AND granule = 'ten' AND isfinite(num)
    GROUP BY ALL
)
SELECT station_code, step, s_time, num, coalesce(n, 0) AS n_residuals,
       CASE WHEN n >= 10 THEN num + sorted[(n + 9) // 10] END AS band_low,
       CASE WHEN n >= 10 THEN num + sorted[(9 * n + 9) // 10] END AS band_high
FROM run_steps JOIN newest USING (result_id) LEFT JOIN residuals USING (station_code, step)
WHERE isfinite(num)
