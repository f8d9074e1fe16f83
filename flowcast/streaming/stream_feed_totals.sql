SELECT station_code, strftime(moment, '%Y%m%d %H00') AS s_time,
       sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num, count(*) AS n_readings
FROM usable_after_feed
GROUP BY ALL
