-- uses: enrich_manager
SELECT count(*) AS total_calls,
       count(DISTINCT agent_num) AS distinct_agents,
       count(DISTINCT call_date) AS distinct_dates,
       count(*) FILTER (coalesce(reason, '') = '') AS missing_reason_rows,
       avg((coalesce(reason, '') = '')::INTEGER) AS missing_reason_share,
       count(*) FILTER (manager_assignment_status <> 'MAPPED') AS unmapped_rows,
       avg((manager_assignment_status <> 'MAPPED')::INTEGER) AS unmapped_share,
       count(*) FILTER (duration_sec <= 0) AS invalid_duration_rows
FROM enrich_manager
