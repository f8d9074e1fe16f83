SELECT result_id, step, station_code, s_time, num, total AS actual, num - total AS error
FROM run_steps JOIN totals USING (model_type, granule, station_code, s_time)
WHERE model_type = 'inNum' AND granule = 'ten' AND isfinite(num)
