WITH numbered AS (
    SELECT *, max(s_time) OVER (PARTITION BY station_code, model_type) AS series_end,
           row_number() OVER (PARTITION BY station_code, model_type ORDER BY s_time)
           - row_number() OVER (PARTITION BY station_code, model_type, total ORDER BY s_time) AS run
    FROM totals WHERE granule = 'ten'
)
SELECT station_code, model_type, min(s_time) AS first_bucket, max(s_time) AS last_bucket, total,
       count(*) AS run_length, last_bucket = series_end AND run_length >= 31 AS blocks_forecast
FROM numbered
GROUP BY station_code, model_type, total, run, series_end
HAVING count(*) >= 6
