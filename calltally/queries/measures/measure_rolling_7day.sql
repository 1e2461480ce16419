-- uses: daily_means, call_calendar
SELECT agent_num, date_key, avg(mean_sec) AS rolling_7day_avg_handle_time
FROM call_calendar
JOIN daily_means ON call_date BETWEEN date_key - 6 AND date_key
GROUP BY ALL
