WITH tails AS (
    SELECT station_code, max(s_time) AS last_bucket,
           CASE WHEN count(*) >= 31 THEN list(total ORDER BY s_time)[-31:] ELSE [] END AS tail
    FROM forecast_totals
    WHERE model_type = 'inNum' AND granule = 'ten'
    GROUP BY ALL
),
described AS (
    SELECT *, list_avg(tail) AS tail_mean, list_stddev_samp(tail) AS tail_std,
           CASE WHEN len(tail) = 0 THEN 'insufficient_history'
                WHEN list_min(tail) = list_max(tail) THEN 'constant_series' ELSE 'ok' END AS status
    FROM tails
)
SELECT *, CASE WHEN status = 'ok' THEN [(v - tail_mean) / tail_std FOR v IN tail[1:30]] ELSE [] END AS model_input
FROM described
