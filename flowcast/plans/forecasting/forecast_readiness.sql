WITH series AS (
    SELECT station_code, count(*) AS n, max(s_time) AS last_bucket, max(bucket_start) AS last_start,
           list(total ORDER BY s_time DESC)[1:31] AS tail
    FROM forecast_totals WHERE model_type = 'inNum' AND granule = 'ten' GROUP BY ALL
),
listed AS (
    SELECT station_code, count(*) FILTER (is_open = 1) AS open_rows
    FROM stations WHERE station_code IS NOT NULL GROUP BY ALL
),
models AS (
    SELECT station_code,
           coalesce(a > 0 AND b > 0 AND len([w FOR w IN weights IF isfinite(w)]) = len(weights)
                    AND len(weights) = 4 * a * (a + 2) + 3 * a + 4 * b * (a + b + 1) + 4 * b + 1, false) AS sound
    FROM (SELECT *, units1::HUGEINT AS a, units2::HUGEINT AS b FROM station_models)
    WHERE model_type = 'inNum' AND granule = 'ten'
)
SELECT station_code, coalesce(n, 0) AS n_obs, last_bucket,
       date_diff('minute', last_start, max(last_start) OVER ()) AS minutes_behind,
       CASE WHEN open_rows IS NULL THEN 'unlisted'
            WHEN open_rows = 0 THEN 'not_open'
            WHEN n_obs < 31 THEN 'insufficient_history'
            WHEN list_min(tail) = list_max(tail) THEN 'constant_series'
            WHEN sound IS NULL THEN 'no_model'
            WHEN NOT sound THEN 'unusable_model'
            ELSE 'ready' END AS status
FROM series FULL JOIN listed USING (station_code) FULL JOIN models USING (station_code)
