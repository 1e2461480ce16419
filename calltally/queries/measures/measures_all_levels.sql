-- uses: related_calls
SELECT CASE grouping(year_month, known_manager_id, agent_num)
            WHEN 7 THEN 'total' WHEN 3 THEN 'month' WHEN 5 THEN 'manager' WHEN 1 THEN 'month_manager'
            ELSE 'month_manager_agent' END AS grain,
       year_month, known_manager_id AS manager_id, agent_num,
       count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       count(DISTINCT agent_num) AS active_agents
FROM related_calls
GROUP BY GROUPING SETS (
    (), (year_month), (known_manager_id), (year_month, known_manager_id), (year_month, known_manager_id, agent_num)
)
