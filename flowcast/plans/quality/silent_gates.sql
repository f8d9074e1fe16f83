WITH reports AS (
    SELECT * FROM (
        SELECT station_code, gate_code, received_at, in_num, moment FROM usable
        UNION ALL
        SELECT station_code, gate_code, received_at, coalesce(self_in + transfer_in, 0),
               try_strptime(s_time[1:13], '%Y%m%d %H%M')
        FROM side_readings
        WHERE station_code IS NOT NULL AND regexp_matches(s_time, '^\d{8} ([01]\d|2[0-3])[0-5]\d') AND s_time >= '0001'
    ) WHERE moment <= received_at + INTERVAL 60 MINUTE
),
gates AS (
    SELECT station_code, gate_code, max(moment) AS last_moment, max(max(received_at)) OVER () AS now,
           count(DISTINCT moment::DATE) AS n_days,
           sum(in_num) AS entries, sum(sum(in_num)) OVER (PARTITION BY station_code) AS station_entries
    FROM reports GROUP BY station_code, gate_code
),
habits AS (
    SELECT station_code, gate_code, hour(moment) AS hour, count(DISTINCT moment::DATE) AS days FROM reports GROUP BY ALL
),
missed AS (
    SELECT *, hour(unnest(range(date_trunc('hour', last_moment) + INTERVAL 1 HOUR, date_trunc('hour', now), INTERVAL 1 HOUR)))
              AS hour
    FROM gates
),
chances AS (
    SELECT station_code, gate_code, product(1 - days / (n_days + 1)) AS chance
    FROM missed JOIN habits USING (station_code, gate_code, hour) GROUP BY ALL
)
SELECT station_code, gate_code, strftime(last_moment, '%Y%m%d %H%M') AS last_time,
       date_diff('minute', last_moment, now) AS minutes_silent, chance,
       bool_and(coalesce(chance, 1) < 0.003) OVER (PARTITION BY station_code) AS station_silent,
       CASE WHEN station_entries > 0 THEN entries / station_entries END AS entry_share
FROM gates LEFT JOIN chances USING (station_code, gate_code)
WHERE gate_code IS NOT NULL
QUALIFY chance < 0.003
