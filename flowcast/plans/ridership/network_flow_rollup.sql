WITH memberships AS (
    SELECT *, unnest(['station', 'line', 'network']) AS unit_kind, unnest([station_code, line_code, 'all']) AS unit_code
    FROM usable JOIN open_stations USING (station_code)
)
SELECT moment::DATE AS flow_day, unit_kind, unit_code, sum(in_num)::BIGINT AS in_num, sum(out_num)::BIGINT AS out_num,
       count(DISTINCT station_code) AS n_stations,
       CASE WHEN sum(in_num) > 0
            THEN sum(transfer_in) FILTER (self_in IS NOT NULL) / sum(in_num) END AS transfer_share
FROM memberships
GROUP BY ALL
