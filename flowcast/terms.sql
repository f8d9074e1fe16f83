WITH
granules (granule, minutes) AS (VALUES ('ten', 10), ('fifteen', 15), ('thirty', 30), ('sixty', 60)),

-- Every reading with its entries, its exits and its time, which is null unless s_time is valid.
timed_readings AS (
    SELECT *,
           coalesce(self_in + transfer_in, 0) AS in_num,
           coalesce(self_out + transfer_out, 0) AS out_num,
           CASE WHEN regexp_matches(s_time, '^\d{8} ([01]\d|2[0-3])[0-5]\d') AND s_time >= '0001'
                THEN try_strptime(s_time[1:13], '%Y%m%d %H%M') END AS moment,
           coalesce(regexp_full_match(s_date, '\d{8}') AND s_date >= '0001'
                    AND strftime(try_strptime(s_date, '%Y%m%d'), '%Y%m%d') = s_date, false) AS has_date
    FROM readings
),
usable AS (SELECT * FROM timed_readings WHERE station_code IS NOT NULL AND moment IS NOT NULL),

-- Each usable reading once per granule, and then once more per model type.
bucketed AS (
    SELECT *, strftime(bucket_start, '%Y%m%d %H%M') AS bucket
    FROM (SELECT *, moment - to_minutes(minute(moment) % minutes) AS bucket_start FROM usable, granules)
),
flows AS (
    SELECT *, 'inNum' AS model_type, in_num AS flow FROM bucketed
    UNION ALL
    SELECT *, 'outNum', out_num FROM bucketed
),

-- Totals of all dates, of the training period, and up to the open end date.
totals AS (
    SELECT model_type, granule, station_code, bucket AS s_time, bucket_start, sum(flow)::BIGINT AS total
    FROM flows GROUP BY ALL
),
training_totals AS (
    SELECT model_type, granule, station_code, bucket AS s_time, sum(flow)::BIGINT AS total
    FROM flows WHERE s_date >= '20180215' GROUP BY ALL
),
forecast_totals AS (
    SELECT model_type, granule, station_code, bucket AS s_time, bucket_start, sum(flow)::BIGINT AS total
    FROM flows WHERE s_date <= '20501231' GROUP BY ALL
),

open_stations AS (
    SELECT station_code, min(station_name) AS station_name, coalesce(min(line_code), '(none)') AS line_code
    FROM stations WHERE is_open = 1 AND station_code IS NOT NULL GROUP BY ALL
),

-- Forecast runs that have a station and a valid last bucket, and their values one by one.
placed_runs AS (
    SELECT * FROM (
        SELECT r.*, coalesce(minutes, 1) AS minutes,
               CASE WHEN regexp_matches(last_bucket, '^\d{8} ([01]\d|2[0-3])[0-5]\d') AND last_bucket >= '0001'
                    THEN try_strptime(last_bucket[1:13], '%Y%m%d %H%M') END AS moment
        FROM forecast_runs r LEFT JOIN granules USING (granule)
    ) WHERE station_code IS NOT NULL AND moment IS NOT NULL
),
run_steps AS (
    SELECT * EXCLUDE (forecast_values), forecast_values[step] AS num,
           strftime(moment + to_minutes(step * minutes), '%Y%m%d %H%M') AS s_time
    FROM (SELECT *, generate_subscripts(forecast_values, 1)::INT AS step FROM placed_runs)
),

-- Each feed message once, with its verdict, and each reading's newest good message.
message_fields AS (
    SELECT message_id, reading_id, received_at, doc,
           doc ->> 'sDate' AS s_date, doc ->> 'sTime' AS s_time,
           doc ->> 'stationCode' AS station_code, doc ->> 'gateCode' AS gate_code,
           try_cast(doc ->> 'selfIn' AS BIGINT) AS self_in, try_cast(doc ->> 'transferIn' AS BIGINT) AS transfer_in,
           try_cast(doc ->> 'selfOut' AS BIGINT) AS self_out, try_cast(doc ->> 'transferOut' AS BIGINT) AS transfer_out
    FROM (
        SELECT DISTINCT message_id, reading_id, received_at,
               CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
        FROM reading_feed
    )
),
messages AS (
    SELECT *,
           coalesce(self_in + transfer_in, 0) AS in_num,
           coalesce(self_out + transfer_out, 0) AS out_num,
           CASE WHEN regexp_matches(s_time, '^\d{8} ([01]\d|2[0-3])[0-5]\d') AND s_time >= '0001'
                THEN try_strptime(s_time[1:13], '%Y%m%d %H%M') END AS moment,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN list_bool_or([json_type(doc, f) NOT IN ('NULL', 'VARCHAR')
                                   FOR f IN ['sDate', 'sTime', 'stationCode', 'gateCode']])
                  OR list_bool_or([json_type(doc, f) <> 'NULL' AND (json_type(doc, f) NOT IN ('BIGINT', 'UBIGINT')
                                                                    OR try_cast(doc ->> f AS BIGINT) IS NULL)
                                   FOR f IN ['selfIn', 'transferIn', 'selfOut', 'transferOut']]) THEN 'wrong_type'
                WHEN station_code IS NULL THEN 'no_station'
                WHEN moment IS NULL THEN 'bad_time'
                ELSE 'good' END AS verdict
    FROM message_fields
),
newest_messages AS (
    SELECT * FROM messages WHERE verdict = 'good'
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY message_id DESC) = 1
),
usable_after_feed AS (
    SELECT station_code, moment, in_num, out_num FROM newest_messages
    UNION ALL
    SELECT station_code, moment, in_num, out_num FROM usable ANTI JOIN newest_messages USING (reading_id)
)
