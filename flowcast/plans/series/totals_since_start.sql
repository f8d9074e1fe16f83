SELECT station_code, bucket AS s_time, sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num
FROM bucketed
WHERE granule = 'ten' AND s_date >= '20180215'
GROUP BY ALL
