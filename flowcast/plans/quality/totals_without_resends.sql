WITH versions AS (
    SELECT *, gate_code IS NULL OR 1 = row_number() OVER (
                  PARTITION BY station_code, gate_code, moment ORDER BY received_at DESC, reading_id DESC) AS kept
    FROM bucketed WHERE granule = 'fifteen'
)
SELECT station_code, bucket AS s_time,
       sum(if(kept, in_num, 0))::BIGINT AS in_num, sum(if(kept, out_num, 0))::BIGINT AS out_num,
       count(*) FILTER (NOT kept) AS n_dropped,
       sum(if(kept, 0, in_num))::BIGINT AS in_excess, sum(if(kept, 0, out_num))::BIGINT AS out_excess
FROM versions
GROUP BY ALL
