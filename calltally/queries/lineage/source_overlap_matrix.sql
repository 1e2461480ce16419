WITH per_feed AS (
    SELECT *
    FROM stg_call_raw
    WHERE agent_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_ref, source_system ORDER BY load_ts DESC, stg_call_raw_id DESC) = 1
)
SELECT a.source_system AS source_a, b.source_system AS source_b,
       count(*) AS shared_calls,
       count(*) FILTER (a.agent_num <> b.agent_num) AS agent_conflicts,
       count(*) FILTER (a.call_date <> b.call_date) AS date_conflicts,
       count(*) FILTER (a.duration_sec <> b.duration_sec) AS duration_conflicts,
       count(*) FILTER (a.reason IS DISTINCT FROM b.reason) AS reason_conflicts,
       count(*) FILTER (a.resolved_flag <> b.resolved_flag) AS resolved_conflicts
FROM per_feed a
JOIN per_feed b ON b.call_ref = a.call_ref AND a.source_system < b.source_system
GROUP BY ALL
