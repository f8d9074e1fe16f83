SELECT granule, station_code, bucket AS s_time,
       sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num, count(*) AS n_readings
FROM (SELECT * FROM bucketed UNION ALL BY NAME SELECT *, 'raw' AS granule, s_time AS bucket FROM usable)
WHERE s_date <= '20501231'
GROUP BY ALL
