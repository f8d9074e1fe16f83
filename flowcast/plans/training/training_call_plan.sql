WITH calls AS (
    SELECT call_id,
           CASE WHEN list_count(a) < 3 THEN 'usage'
                WHEN a[1] NOT IN ('stationIn', 'stationOut') THEN 'unknown_model' ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN if(a[1] = 'stationIn', 'inNum', 'outNum') END AS model_type,
           CASE WHEN outcome = 'ok' THEN a[2] END AS start_date,
           CASE WHEN outcome = 'ok' THEN a[3] END AS granule
    FROM (SELECT *, if(len(args) > 3, ['stationIn', '20180215', 'ten'], args) AS a FROM job_calls)
    WHERE job_name = 'train'
),
call_totals AS (
    SELECT call_id, station_code, coalesce((moment - to_minutes(minute(moment) % minutes))::VARCHAR, s_time) AS bucket,
           sum(if(model_type = 'inNum', in_num, out_num)) AS total
    FROM calls LEFT JOIN granules USING (granule) JOIN usable ON s_date >= start_date
    GROUP BY ALL
),
series AS (
    SELECT call_id, station_code, count(*) AS n, count(*) >= 34 AND min(total) < max(total) AS trainable
    FROM call_totals GROUP BY ALL
)
SELECT call_id, outcome, model_type, start_date, granule,
       CASE WHEN outcome = 'ok' THEN count(n) END AS n_models,
       CASE WHEN outcome = 'ok' THEN count(*) FILTER (trainable) END AS n_trainable,
       CASE WHEN outcome = 'ok' THEN coalesce(sum(10 * (n - 33)) FILTER (trainable), 0)::BIGINT END AS updates,
       CASE WHEN outcome = 'ok' THEN coalesce(max(n), 0) END AS longest_series
FROM calls LEFT JOIN series USING (call_id)
GROUP BY call_id, outcome, model_type, start_date, granule
