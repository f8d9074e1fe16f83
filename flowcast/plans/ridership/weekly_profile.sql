WITH half_hours AS (
    SELECT station_code, bucket_start, sum(in_num)::DOUBLE AS entries, sum(out_num)::DOUBLE AS exits
    FROM bucketed WHERE granule = 'thirty' GROUP BY ALL
)
SELECT station_code, isodow(bucket_start)::INT AS week_day, strftime(bucket_start, '%H%M') AS slot, count(*) AS n_days,
       avg(entries) AS in_mean, avg(exits) AS out_mean, median(entries) AS in_median, median(exits) AS out_median
FROM half_hours
GROUP BY ALL
