WITH before_feed AS (
    SELECT station_code, bucket AS s_time, sum(in_num)::BIGINT AS old_in, sum(out_num)::BIGINT AS old_out
    FROM bucketed WHERE granule = 'ten' GROUP BY ALL
),
after_feed AS (
    SELECT station_code, strftime(moment - to_minutes(minute(moment) % 10), '%Y%m%d %H%M') AS s_time,
           sum(in_num)::BIGINT AS new_in, sum(out_num)::BIGINT AS new_out
    FROM usable_after_feed GROUP BY ALL
)
SELECT station_code, s_time,
       CASE WHEN old_in IS NULL THEN 'added' WHEN new_in IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       old_in, old_out, new_in, new_out
FROM before_feed FULL JOIN after_feed USING (station_code, s_time)
WHERE old_in IS DISTINCT FROM new_in OR old_out IS DISTINCT FROM new_out
