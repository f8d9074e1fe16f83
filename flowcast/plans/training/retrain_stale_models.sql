WITH stored AS (
    SELECT model_type, granule, station_code, saved_at, [abs(w::DOUBLE) FOR w IN weights IF isfinite(w)] AS finite,
           coalesce(a > 0 AND b > 0 AND len(finite) = len(weights)
                    AND len(weights) = 4 * a * (a + 2) + 3 * a + 4 * b * (a + b + 1) + 4 * b + 1, false) AS sound
    FROM (SELECT *, units1::HUGEINT AS a, units2::HUGEINT AS b FROM station_models)
),
series AS (
    SELECT model_type, granule, station_code, count(*) AS n
    FROM training_totals WHERE model_type = 'inNum' AND granule = 'sixty' GROUP BY ALL
)
SELECT model_type, granule, station_code,
       CASE WHEN saved_at IS NULL THEN 'added'
            WHEN n IS NULL OR sound AND saved_at >= TIMESTAMP '2018-02-12' THEN 'kept' ELSE 'replaced' END AS outcome,
       CASE WHEN outcome <> 'kept' THEN n END AS n_obs,
       outcome <> 'kept' OR sound AS usable,
       CASE WHEN outcome = 'kept' THEN coalesce(list_sum(finite), 0) END AS kept_weight_sum
FROM stored FULL JOIN series USING (model_type, granule, station_code)
