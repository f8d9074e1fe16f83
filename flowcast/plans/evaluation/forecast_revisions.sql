WITH revised AS (
    SELECT model_type, granule, station_code, s_time,
           first(num ORDER BY issued_at, result_id) AS first_num, last(num ORDER BY issued_at, result_id) AS last_num
    FROM run_steps WHERE isfinite(num) GROUP BY ALL HAVING count(*) > 1
)
SELECT model_type, granule, station_code, count(*) AS n_revised, avg(abs(last_num - first_num)) AS mean_revision,
       avg(abs(first_num - total)) AS first_mae, avg(abs(last_num - total)) AS last_mae
FROM revised JOIN totals USING (model_type, granule, station_code, s_time) GROUP BY ALL
