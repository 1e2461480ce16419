-- uses: calls, listed_agents
SELECT *, 'MAPPED' AS manager_assignment_status FROM listed_agents
UNION
SELECT agent_num, NULL, NULL, 'UNMAPPED_ORG_CHART_GAP' FROM calls ANTI JOIN listed_agents USING (agent_num)
