SELECT station_code, model_type, list(total ORDER BY s_time) AS series, count(*) AS n_obs,
       min(s_time) AS first_bucket, max(s_time) AS last_bucket
FROM totals
WHERE granule = 'ten'
GROUP BY ALL
