WITH series AS (
    SELECT station_code, list(total ORDER BY s_time) AS x, list(s_time ORDER BY s_time) AS buckets
    FROM training_totals
    WHERE model_type = 'inNum' AND granule = 'ten'
    GROUP BY ALL HAVING count(*) >= 34
)
SELECT station_code, s::INT AS start_pos, buckets[s + 1] AS first_bucket, buckets[s + 31] AS label_bucket,
       x[s + 1:s + 30] AS inputs, x[s + 2:s + 31] AS labels
FROM (SELECT *, unnest(range(len(x) - 31)) AS s FROM series)
