WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY station_code, gate_code ORDER BY moment) + INTERVAL 60 MINUTE
              AS follows_break
    FROM usable WHERE gate_code IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY station_code, gate_code ORDER BY moment) AS spell
    FROM marked
)
SELECT station_code, gate_code,
       strftime(min(moment), '%Y%m%d %H%M') AS first_time, strftime(max(moment), '%Y%m%d %H%M') AS last_time,
       count(*) AS n_readings, sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num
FROM numbered
GROUP BY station_code, gate_code, spell
