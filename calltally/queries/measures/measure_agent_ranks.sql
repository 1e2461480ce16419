-- uses: related_calls
SELECT week_start, agent_num, manager_id,
       count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       rank() OVER (team ORDER BY count(*) DESC)::INTEGER AS rank_within_team_by_volume,
       rank() OVER (team ORDER BY sum(duration_sec)::DOUBLE / count(*))::INTEGER AS rank_within_team_by_speed
FROM related_calls
GROUP BY week_start, agent_num, manager_id, unmapped
WINDOW team AS (PARTITION BY week_start, manager_id)
QUALIFY NOT unmapped
