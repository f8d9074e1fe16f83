SELECT model_path, model_type, granule, station_code,
       CASE WHEN coalesce(a < 1 OR b < 1, true) THEN 'bad_shape'
            WHEN len(weights) IS DISTINCT FROM 4 * a * (a + 2) + 3 * a + 4 * b * (a + b + 1) + 4 * b + 1
            THEN 'bad_length'
            WHEN len([w FOR w IN weights IF isfinite(w)]) < len(weights) THEN 'not_finite'
            ELSE 'usable' END AS verdict,
       coalesce(len(weights), 0)::INT AS weight_count,
       CASE WHEN verdict = 'usable' THEN sqrt(list_sum([w::DOUBLE * w::DOUBLE FOR w IN weights])) END AS weight_norm,
       station_code NOT IN (SELECT station_code FROM open_stations) AS orphan
FROM (SELECT *, units1::HUGEINT AS a, units2::HUGEINT AS b FROM station_models)
