WITH hourly AS (
    SELECT bucket AS s_time, station_code, station_name, sum(in_num + out_num)::BIGINT AS flow
    FROM bucketed JOIN open_stations USING (station_code) WHERE granule = 'sixty' GROUP BY ALL
)
SELECT s_time, (row_number() OVER (same_hour ORDER BY flow DESC, station_code))::INT AS place, station_code,
       station_name, flow,
       CASE WHEN sum(flow) OVER same_hour > 0 THEN flow / sum(flow) OVER same_hour END AS flow_share
FROM hourly
WINDOW same_hour AS (PARTITION BY s_time)
QUALIFY place <= 10
