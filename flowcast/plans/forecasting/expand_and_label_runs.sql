SELECT result_id, step, station_code || s_time AS forecast_id, station_code, s_time, num, station_name
FROM run_steps JOIN stations USING (station_code)
WHERE is_open = 1
