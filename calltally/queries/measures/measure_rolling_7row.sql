-- uses: daily_means, call_calendar
SELECT agent_num, date_key, avg(mean_sec) AS rolling_7row_avg_handle_time
FROM (
    SELECT *
    FROM call_calendar
    JOIN daily_means ON call_date <= date_key
    QUALIFY row_number() OVER (PARTITION BY agent_num, date_key ORDER BY call_date DESC) <= 7
)
GROUP BY ALL
