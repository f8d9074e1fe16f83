SELECT model_type, granule, line_code, s_time, sum(num) AS num_sum, count(DISTINCT station_code) AS n_stations,
       n_open, n_stations / n_open AS coverage
FROM forecast_store
JOIN (SELECT station_code, line_code, count(*) OVER (PARTITION BY line_code) AS n_open FROM open_stations)
     USING (station_code)
WHERE isfinite(num)
GROUP BY model_type, granule, line_code, s_time, n_open
