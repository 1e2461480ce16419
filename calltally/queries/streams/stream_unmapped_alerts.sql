SELECT DISTINCT agent_num, call_date, 'UNMAPPED_ORG_CHART_GAP' AS manager_assignment_status
FROM stg_call_raw
ANTI JOIN org_chart USING (agent_num)
WHERE agent_num IS NOT NULL
