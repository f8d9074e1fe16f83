SELECT s_date, station_code, count(*) AS n_readings, sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num
FROM usable
WHERE has_date
GROUP BY ALL
