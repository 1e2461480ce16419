-- uses: related_calls
SELECT week_start, week(week_start)::TINYINT AS iso_week, known_manager_id AS manager_id,
       count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       count(DISTINCT agent_num) AS active_agents
FROM related_calls
WHERE isodow(call_date) <= 5
GROUP BY week_start, known_manager_id
