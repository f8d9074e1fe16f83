SELECT coalesce(station_code, '(none)') AS station_code, received_at::DATE AS arrival_day, count(*) AS n_readings,
       count(*) FILTER (moment IS NULL) AS n_bad_time,
       count(*) FILTER (NOT has_date) AS n_bad_date,
       count(*) FILTER (list_count([self_in, transfer_in, self_out, transfer_out]) < 4) AS n_null_count,
       count(*) FILTER (self_in < 0 OR transfer_in < 0 OR self_out < 0 OR transfer_out < 0) AS n_negative,
       count(*) FILTER (received_at > moment + INTERVAL 30 MINUTE) AS n_late,
       sum(coalesce(self_in, 0) + coalesce(transfer_in, 0) - in_num)::BIGINT AS lost_entries,
       sum(coalesce(self_out, 0) + coalesce(transfer_out, 0) - out_num)::BIGINT AS lost_exits
FROM timed_readings
GROUP BY 1, 2
