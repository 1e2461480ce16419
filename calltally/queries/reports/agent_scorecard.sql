-- uses: related_calls
SELECT call_date, manager_id, manager_name, agent_num, agent_name,
       count(*) AS calls_handled,
       sum(duration_sec)::DOUBLE / count(*) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       rank() OVER (team ORDER BY count(*) DESC)::INTEGER AS rank_within_team_by_volume,
       rank() OVER (team ORDER BY sum(duration_sec)::DOUBLE / count(*))::INTEGER AS rank_within_team_by_speed
FROM related_calls
GROUP BY call_date, manager_id, manager_name, agent_num, agent_name
WINDOW team AS (PARTITION BY call_date, manager_id)
