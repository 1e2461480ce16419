SELECT agent_num, agent_name, manager_id
FROM org_chart
WHERE agent_num IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY agent_num)
