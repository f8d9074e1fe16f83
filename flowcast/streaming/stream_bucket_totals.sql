SELECT station_code, bucket AS s_time,
       sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num, count(*) AS n_readings
FROM bucketed
WHERE granule = 'ten'
GROUP BY ALL
