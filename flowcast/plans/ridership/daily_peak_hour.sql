WITH buckets AS (
    SELECT station_code, s_date, bucket, bucket_start, sum(in_num) AS entries
    FROM bucketed WHERE granule = 'ten' AND s_date IS NOT NULL GROUP BY ALL
),
hours AS (
    SELECT station_code, s_date, bucket AS peak_start,
           (sum(entries) OVER (service_day ORDER BY bucket_start
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 50 MINUTE FOLLOWING))::BIGINT AS peak_in,
           (sum(entries) OVER service_day)::BIGINT AS day_in
    FROM buckets
    WINDOW service_day AS (PARTITION BY station_code, s_date)
)
SELECT *, CASE WHEN day_in > 0 THEN peak_in / day_in END AS peak_share
FROM hours
QUALIFY row_number() OVER (PARTITION BY station_code, s_date ORDER BY peak_in DESC, peak_start) = 1
