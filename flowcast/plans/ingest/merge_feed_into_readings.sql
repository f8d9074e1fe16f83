SELECT reading_id, s_date, s_time, station_code, gate_code, self_in, transfer_in, self_out, transfer_out, received_at,
       CASE WHEN reading_id IN (SELECT reading_id FROM readings) THEN 'updated' ELSE 'inserted' END AS outcome
FROM newest_messages
UNION ALL
SELECT * EXCLUDE (remark), 'kept'
FROM readings ANTI JOIN newest_messages USING (reading_id)
