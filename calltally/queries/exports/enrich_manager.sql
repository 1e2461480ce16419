-- uses: dedup_first_seen, listed_agents
SELECT call_ref, c.agent_num, agent_name, manager_id,
       CASE WHEN a.agent_num IS NULL THEN 'UNMAPPED_ORG_CHART_GAP' ELSE 'MAPPED' END AS manager_assignment_status,
       call_date, start_ts, duration_sec, reason, resolved, load_ts, source
FROM dedup_first_seen c
LEFT JOIN listed_agents a ON a.agent_num = c.agent_num
