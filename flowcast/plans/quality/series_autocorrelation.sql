WITH series AS (
    SELECT station_code, list(total ORDER BY s_time) AS x, avg(total) AS m, count(*) AS n
    FROM totals WHERE model_type = 'inNum' AND granule = 'sixty' GROUP BY ALL HAVING count(*) >= 34
)
SELECT station_code, k::INT AS lag_steps, n - k AS n_pairs,
       CASE WHEN list_min(x) < list_max(x)
            THEN list_sum([(x[t] - m) * (x[t + k] - m) FOR t IN range(1, n - k + 1)])
                 / list_sum([(v - m) * (v - m) FOR v IN x]) END AS autocorrelation
FROM (SELECT *, unnest(range(1, 31)) AS k FROM series)
