WITH hourly AS (
    SELECT *, lag(total) OVER (PARTITION BY station_code ORDER BY s_time) AS previous
    FROM totals WHERE model_type = 'inNum' AND granule = 'sixty'
)
SELECT h.station_code, count(*) AS n_scored, avg(abs(num - h.total)) AS model_mae,
       avg(abs(h.previous - h.total)) AS last_value_mae, avg(abs(w.total - h.total)) AS last_week_mae,
       1 - model_mae / nullif(least(last_value_mae, last_week_mae), 0) AS skill
FROM forecast_store
JOIN hourly h USING (model_type, granule, station_code, s_time)
JOIN hourly w ON w.station_code = h.station_code AND w.bucket_start = h.bucket_start - INTERVAL 7 DAY
WHERE isfinite(num)
GROUP BY h.station_code
