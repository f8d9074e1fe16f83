SELECT line_code, strftime(bucket_start - to_minutes(earlier), '%Y%m%d %H%M') AS window_start,
       sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num, count(*) AS n_readings
FROM (SELECT *, unnest(range(0, 60, 10)) AS earlier FROM bucketed WHERE granule = 'ten')
JOIN open_stations USING (station_code)
GROUP BY ALL
