-- uses: daily_means
SELECT d.agent_num, d.call_date, s.call_date AS window_start_date, 7::BIGINT AS rows_in_window,
       (d.call_date - s.call_date + 1)::INTEGER AS window_calendar_span
FROM daily_means d
JOIN daily_means s ON s.agent_num = d.agent_num AND s.day_no = d.day_no - 6
WHERE window_calendar_span > 7
