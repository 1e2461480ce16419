-- uses: calls, listed_agents
SELECT c.*, a.agent_name, a.manager_id, m.manager_id AS known_manager_id, m.manager_name, m.title,
       a.agent_num IS NULL AS unmapped,
       CASE WHEN a.agent_num IS NULL THEN 'UNMAPPED_ORG_CHART_GAP' ELSE 'MAPPED' END AS manager_assignment_status,
       date_trunc('week', c.call_date)::DATE AS week_start,
       strftime(c.call_date, '%Y-%m') AS year_month
FROM calls c
LEFT JOIN listed_agents a ON a.agent_num = c.agent_num
LEFT JOIN manager_reference m ON m.manager_id = a.manager_id
