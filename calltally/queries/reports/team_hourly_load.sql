-- uses: related_calls
SELECT manager_id, isodow(start_ts)::TINYINT AS day_of_week, hour(start_ts)::TINYINT AS hour_of_day,
       count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       count(DISTINCT agent_num) AS active_agents
FROM related_calls
GROUP BY ALL
