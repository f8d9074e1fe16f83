WITH scored AS (
    SELECT model_type, granule, station_code, CASE WHEN isfinite(num) THEN total END AS actual, num - actual AS error
    FROM forecast_store JOIN granules USING (granule) LEFT JOIN totals USING (model_type, granule, station_code, s_time)
    WHERE model_type IN ('inNum', 'outNum')
)
SELECT model_type, granule, station_code, count(*) AS n_forecasts, count(error) AS n_scored, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias, sum(abs(error)) / nullif(sum(abs(actual)), 0) AS wape
FROM scored
GROUP BY ALL
