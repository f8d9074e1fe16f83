WITH winners AS (
    SELECT model_type, granule, station_code || s_time AS forecast_id, station_code, s_time, num, station_name
    FROM run_steps JOIN open_stations USING (station_code)
    WHERE isfinite(num)
    QUALIFY row_number() OVER (PARTITION BY model_type, granule, forecast_id ORDER BY issued_at DESC, result_id DESC) = 1
)
SELECT w.*, if(s.forecast_id IS NULL, 'inserted', 'replaced') AS outcome
FROM winners w LEFT JOIN forecast_store s USING (model_type, granule, forecast_id)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome
FROM forecast_store ANTI JOIN winners USING (model_type, granule, forecast_id)
