-- uses: staged_export_calls, listed_agents
SELECT call_date, manager_id, manager_name, agent_num, agent_name,
       count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       rank() OVER (PARTITION BY call_date, manager_id ORDER BY count(*) DESC)::INTEGER AS rank_within_team_by_volume
FROM staged_export_calls
LEFT JOIN listed_agents USING (agent_num)
LEFT JOIN manager_reference USING (manager_id)
WHERE (SELECT min(duration_sec) FROM staged_export_calls) > 0
GROUP BY call_date, manager_id, manager_name, agent_num, agent_name
