-- uses: calls
SELECT count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       count(DISTINCT agent_num) AS active_agents
FROM calls
