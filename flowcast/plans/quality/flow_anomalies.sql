WITH hourly AS (
    SELECT station_code, s_time, total, (station_code, hour(bucket_start), isodow(bucket_start) > 5) AS peers
    FROM totals WHERE model_type = 'inNum' AND granule = 'sixty'
),
centred AS (SELECT *, median(total::DOUBLE) OVER (PARTITION BY peers) AS usual FROM hourly)
SELECT station_code, s_time, total, usual, median(abs(total - usual)) OVER (PARTITION BY peers) AS spread,
       (total - usual) / nullif(spread, 0) AS score
FROM centred
QUALIFY count(*) OVER (PARTITION BY peers) >= 5 AND spread > 0 AND abs(total - usual) > 6 * spread
