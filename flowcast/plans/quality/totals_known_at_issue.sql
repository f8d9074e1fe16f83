WITH runs AS (
    SELECT result_id, model_type, granule, station_code, issued_at,
           strftime(moment - to_minutes(minute(moment) % minutes), '%Y%m%d %H%M') AS bucket
    FROM placed_runs SEMI JOIN granules USING (granule)
    WHERE model_type IN ('inNum', 'outNum')
)
SELECT result_id, station_code, bucket AS s_time,
       coalesce(sum(flow) FILTER (received_at <= issued_at), 0)::BIGINT AS known_total,
       coalesce(sum(flow), 0)::BIGINT AS final_total,
       count(*) FILTER (received_at > issued_at) AS n_later, max(received_at) AS complete_at
FROM runs LEFT JOIN flows USING (model_type, granule, station_code, bucket)
GROUP BY ALL
