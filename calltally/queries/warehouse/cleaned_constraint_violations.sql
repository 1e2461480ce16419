-- uses: calls, listed_agents
SELECT table_name, unnest(map_keys(counts)) AS constraint_name, unnest(map_values(counts)) AS violation_count
FROM (
    SELECT 'stg_call_raw', MAP {
        'primary_key': count(*) - count(DISTINCT stg_call_raw_id),
        'not_null': 0,
        'max_length': count(*) FILTER (
            length(call_ref) > 20 OR length(agent_id_raw) > 20 OR length(reason) > 100 OR length(source_system) > 30
        )
    }
    FROM stg_call_raw
    UNION ALL
    SELECT 'fact_call_clean', MAP {
        'primary_key': 0,
        'foreign_key': 0,
        'not_null': 0,
        'positive_duration': count(*) FILTER (duration_sec <= 0),
        'max_length': count(*) FILTER (length(call_ref) > 20 OR length(reason) > 100 OR length(source_system) > 30)
    }
    FROM calls
    UNION ALL
    SELECT 'dim_agent', MAP {
        'primary_key': 0,
        'foreign_key': count(manager_id) FILTER (manager_id NOT IN (SELECT manager_id FROM manager_reference)),
        'not_null': 0,
        'known_status': 0,
        'max_length': count(*) FILTER (length(agent_name) > 100 OR length(manager_id) > 10)
    }
    FROM listed_agents
    UNION ALL
    SELECT 'dim_manager', MAP {
        'primary_key': count(*) - count(DISTINCT manager_id),
        'not_null': 0,
        'max_length': count(*) FILTER (length(manager_id) > 10 OR length(manager_name) > 100 OR length(title) > 50)
    }
    FROM manager_reference
    UNION ALL
    SELECT 'dim_date', MAP {'primary_key': 0, 'not_null': 0}
) checks (table_name, counts)
