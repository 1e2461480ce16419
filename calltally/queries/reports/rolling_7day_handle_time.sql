-- uses: daily_means
SELECT d.agent_num, d.call_date,
       d.mean_sec AS daily_avg_handle_time,
       avg(w.mean_sec) AS rolling_7day_avg_handle_time,
       count(*) AS days_with_calls_in_window
FROM daily_means d
JOIN daily_means w ON w.agent_num = d.agent_num AND d.call_date - w.call_date BETWEEN 0 AND 6
GROUP BY ALL
