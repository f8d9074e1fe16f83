WITH pairs AS (
    SELECT station_code, s_time AS gap_after, lead(s_time) OVER series AS resumes_at,
           date_diff('minute', bucket_start, lead(bucket_start) OVER series) // 30 - 1 AS missing_buckets,
           row_number() OVER series - 1 AS pos, count(*) OVER (PARTITION BY station_code) AS n
    FROM totals WHERE model_type = 'inNum' AND granule = 'thirty'
    WINDOW series AS (PARTITION BY station_code ORDER BY s_time)
)
SELECT station_code, gap_after, resumes_at, missing_buckets,
       len([s FOR s IN range(n - 31) IF n >= 34 AND s <= pos AND pos + 1 <= s + 30]) AS windows_crossing
FROM pairs
WHERE missing_buckets > 0
