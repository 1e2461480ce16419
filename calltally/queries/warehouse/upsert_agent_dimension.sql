-- uses: build_agent_dimension, relisted_agents
SELECT n.*, 'MAPPED' AS manager_assignment_status, o.manager_id AS previous_manager_id,
       CASE WHEN o.agent_num IS NULL THEN 'added'
            WHEN o.manager_assignment_status <> 'MAPPED' THEN 'gap_closed'
            WHEN o.manager_id IS DISTINCT FROM n.manager_id THEN 'transferred'
            WHEN o.agent_name IS DISTINCT FROM n.agent_name THEN 'renamed'
            ELSE 'unchanged' END AS change_kind
FROM relisted_agents n
LEFT JOIN build_agent_dimension o ON o.agent_num = n.agent_num
UNION ALL
SELECT *, manager_id, 'unchanged' FROM build_agent_dimension ANTI JOIN relisted_agents USING (agent_num)
