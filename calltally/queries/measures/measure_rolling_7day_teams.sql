-- uses: related_calls, call_calendar
SELECT grain, manager_id, date_key, avg(mean_sec) AS rolling_7day_avg_handle_time
FROM call_calendar
JOIN (
    SELECT if(grouping(known_manager_id) = 1, 'total', 'team') AS grain, known_manager_id AS manager_id, call_date,
           avg(duration_sec) AS mean_sec
    FROM related_calls
    GROUP BY GROUPING SETS ((call_date), (call_date, known_manager_id))
) ON call_date BETWEEN date_key - 6 AND date_key
WHERE date_key >= (SELECT date_trunc('month', max(date_key)) FROM call_calendar)
GROUP BY ALL
