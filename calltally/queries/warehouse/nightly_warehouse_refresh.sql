-- uses: dedup_latest, staged_export_calls
SELECT * FROM (
    SELECT * FROM (
        SELECT *, 'kept' AS merge_action FROM dedup_latest
        UNION ALL
        SELECT call_ref, agent_num, call_date, start_ts, duration_sec, reason, resolved_flag, source_system, load_ts,
               CASE WHEN call_ref IN (SELECT call_ref FROM dedup_latest) THEN 'replaced' ELSE 'inserted' END
        FROM staged_export_calls
    )
    QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, merge_action = 'kept') = 1
)
QUALIFY min(duration_sec) OVER () > 0
