SELECT station_code, s_time, (row_number() OVER (series ORDER BY s_time) - 1)::INT AS pos, total,
       CASE WHEN min(total) OVER series < max(total) OVER series
            THEN (total - avg(total) OVER series) / stddev_samp(total) OVER series END AS z,
       CASE WHEN z IS NOT NULL THEN total END AS restored
FROM totals
WHERE model_type = 'inNum' AND granule = 'fifteen'
WINDOW series AS (PARTITION BY station_code)
