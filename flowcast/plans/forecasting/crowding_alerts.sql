WITH history AS (
    SELECT model_type, granule, station_code, bucket, sum(flow)::BIGINT AS total
    FROM flows WHERE s_date <= '20180214' GROUP BY ALL
),
thresholds AS (
    SELECT model_type, granule, station_code, list(total ORDER BY total)[(95 * count(*) + 99) // 100] AS threshold
    FROM history GROUP BY ALL HAVING count(*) >= 31
)
SELECT model_type, granule, forecast_id, station_code, s_time, num, threshold, num - threshold AS excess,
       open_stations.station_name
FROM forecast_store JOIN thresholds USING (model_type, granule, station_code) JOIN open_stations USING (station_code)
WHERE isfinite(num) AND num > threshold
