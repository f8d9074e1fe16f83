WITH hourly AS (
    SELECT station_code, model_type, bucket_start, total, hour(bucket_start) AS hour, isodow(bucket_start) >= 6 AS weekend,
           lead(bucket_start) OVER (PARTITION BY station_code, model_type ORDER BY bucket_start) AS next_start
    FROM totals WHERE granule = 'sixty'
),
medians AS (
    SELECT station_code, model_type, hour, weekend, median(total::DOUBLE) AS usual
    FROM hourly GROUP BY ALL HAVING count(*) >= 5
),
levels AS (
    SELECT station_code, model_type, hour, weekend, usual, median(abs(total - usual)) AS spread
    FROM hourly JOIN medians USING (station_code, model_type, hour, weekend) GROUP BY ALL
),
missing AS (
    SELECT station_code, model_type, unnest(range(bucket_start + INTERVAL 1 HOUR, next_start, INTERVAL 1 HOUR)) AS start
    FROM hourly WHERE next_start <= bucket_start + INTERVAL 24 HOUR
),
judged AS (
    SELECT station_code, model_type, bucket_start, total AS observed, usual,
           CASE WHEN usual IS NOT NULL AND (total < 0 OR spread > 0 AND abs(total - usual) > 6 * spread)
                THEN 'replaced' ELSE 'kept' END AS outcome
    FROM hourly LEFT JOIN levels USING (station_code, model_type, hour, weekend)
    UNION ALL
    SELECT station_code, model_type, start, NULL, usual, 'filled'
    FROM (SELECT *, hour(start) AS hour, isodow(start) >= 6 AS weekend FROM missing)
    JOIN levels USING (station_code, model_type, hour, weekend)
)
SELECT station_code, model_type, strftime(bucket_start, '%Y%m%d %H%M') AS s_time, observed,
       CASE WHEN outcome = 'kept' THEN observed::DOUBLE ELSE usual END AS repaired, outcome
FROM judged
