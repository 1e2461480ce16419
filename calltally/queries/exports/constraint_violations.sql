-- uses: export_rows
SELECT 'fact_call_clean' AS table_name, 'primary_key' AS constraint_name,
       count(call_ref) - count(DISTINCT call_ref) AS violation_count
FROM stg_call_raw
UNION ALL SELECT 'fact_call_clean', 'not_null', count(*) FROM stg_call_raw WHERE agent_num IS NULL
UNION ALL SELECT 'fact_call_clean', 'foreign_key', count(agent_num) FROM stg_call_raw ANTI JOIN org_chart USING (agent_num)
UNION ALL SELECT 'fact_call_clean', 'positive_duration', count(*) FROM stg_call_raw WHERE duration_sec <= 0
UNION ALL SELECT 'dim_agent', 'primary_key', count(agent_num) - count(DISTINCT agent_num) FROM org_chart
UNION ALL SELECT 'dim_agent', 'not_null', count(*) FROM org_chart WHERE agent_num IS NULL
UNION ALL SELECT 'dim_agent', 'foreign_key', count(manager_id) FROM org_chart ANTI JOIN manager_reference USING (manager_id)
UNION ALL SELECT 'dim_agent', 'max_length', count(*) FROM org_chart WHERE length(agent_name) > 100 OR length(manager_id) > 10
UNION ALL SELECT 'dim_manager', 'primary_key', count(manager_id) - count(DISTINCT manager_id) FROM manager_reference
UNION ALL SELECT 'dim_manager', 'max_length', count(*) FROM manager_reference
          WHERE length(manager_id) > 10 OR length(manager_name) > 100 OR length(title) > 50
UNION ALL SELECT 'stg_call_raw', 'not_null', count(*) FROM export_rows
          WHERE (call_ref || agent_id || call_date || start_time || duration_sec || resolved || load_timestamp) IS NULL
UNION ALL SELECT 'stg_call_raw', 'max_length', count(*) FROM export_rows
          WHERE length(call_ref) > 20 OR length(agent_id) > 20 OR length(reason) > 100
