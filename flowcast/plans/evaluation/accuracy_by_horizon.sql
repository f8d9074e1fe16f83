SELECT model_type, granule, step, count(*) AS n_scored, count(DISTINCT station_code) AS n_stations,
       avg(abs(num - total)) AS mae, median(abs(num - total)) AS median_abs_error,
       sum(abs(num - total)) / nullif(sum(abs(total)), 0) AS wape
FROM run_steps JOIN totals USING (model_type, granule, station_code, s_time)
WHERE isfinite(num)
GROUP BY ALL
