WITH training AS (
    SELECT station_code, model_type, avg(total) AS train_mean, stddev_samp(total) AS train_std,
           min(total) < max(total) AS varies
    FROM training_totals WHERE granule = 'sixty' GROUP BY ALL HAVING count(*) >= 2
),
tails AS (
    SELECT station_code, model_type, list(total ORDER BY s_time)[-31:] AS tail
    FROM forecast_totals WHERE granule = 'sixty' GROUP BY ALL HAVING count(*) >= 31
)
SELECT station_code, model_type, train_mean, train_std, list_avg(tail) AS tail_mean, list_stddev_samp(tail) AS tail_std,
       CASE WHEN varies THEN (tail_mean - train_mean) / train_std END AS mean_shift,
       CASE WHEN varies THEN tail_std / train_std END AS std_ratio
FROM training JOIN tails USING (station_code, model_type)
