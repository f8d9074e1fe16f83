WITH arrivals AS (
    SELECT *, max(moment) OVER (PARTITION BY station_code ORDER BY received_at, reading_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM bucketed WHERE granule = 'ten'
)
SELECT reading_id, station_code, bucket AS s_time, strftime(latest, '%Y%m%d %H%M') AS high_water,
       date_diff('minute', moment, latest) AS minutes_late
FROM arrivals
WHERE minutes_late > 30
