-- uses: related_calls
SELECT call_date, manager_id, manager_name,
       count(*) AS team_calls_handled,
       count(DISTINCT agent_num) AS active_agents,
       avg(duration_sec) AS team_avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS team_resolution_rate,
       rank() OVER (PARTITION BY call_date ORDER BY count(*) DESC)::INTEGER AS team_rank_by_volume
FROM related_calls
WHERE known_manager_id IS NOT NULL
GROUP BY call_date, manager_id, manager_name
