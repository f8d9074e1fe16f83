WITH grouped AS (
    SELECT *, count(*) FILTER (granule = 'sixty') OVER same_hour AS hourly_rows,
           max(num) FILTER (granule = 'sixty') OVER same_hour AS hour_num,
           count(*) OVER same_granule AS parts, sum(num) OVER same_granule AS fine_sum
    FROM forecast_store JOIN granules USING (granule)
    WHERE isfinite(num) AND regexp_matches(s_time, '^\d{8} ([01]\d|2[0-3])[0-5]\d') AND s_time >= '0001'
      AND try_strptime(s_time[1:13], '%Y%m%d %H%M') IS NOT NULL
    WINDOW same_hour AS (PARTITION BY model_type, station_code, s_time[1:11]),
           same_granule AS (PARTITION BY model_type, station_code, s_time[1:11], granule)
)
SELECT model_type, granule, forecast_id, station_code, s_time, num, hour_num, fine_sum,
       num + (hour_num - fine_sum) / parts AS reconciled
FROM grouped
WHERE hourly_rows = 1 AND granule <> 'sixty' AND parts = 60 // minutes
