SELECT station_code, model_type, granule, count(*) AS n_obs, avg(total) AS series_mean,
       stddev_samp(total) AS series_std, greatest(count(*) - 33, 0) AS steps_per_epoch
FROM training_totals
GROUP BY ALL
