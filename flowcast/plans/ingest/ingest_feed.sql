SELECT m.message_id, m.reading_id, m.verdict, good.s_date, good.s_time, good.station_code, good.gate_code,
       good.self_in, good.transfer_in, good.self_out, good.transfer_out
FROM messages m
LEFT JOIN messages good ON good.message_id = m.message_id AND good.verdict = 'good'
