WITH series AS (
    SELECT station_code, list(total ORDER BY s_time) AS x, avg(total) AS mean, stddev_samp(total) AS deviation
    FROM training_totals
    WHERE model_type = 'outNum' AND granule = 'thirty'
    GROUP BY ALL HAVING count(*) >= 34 AND min(total) < max(total)
)
SELECT station_code, step::INT AS step,
       [z[step + k:step + k + 29] FOR k IN [0, 1, 2]] AS inputs,
       [z[step + k:step + k + 29] FOR k IN [1, 2, 3]] AS labels
FROM (SELECT station_code, [(v - mean) / deviation FOR v IN x] AS z, unnest(range(1, len(x) - 32)) AS step FROM series)
