WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY call_ref ORDER BY load_ts, stg_call_raw_id)::INTEGER AS version_no
    FROM stg_call_raw
    WHERE agent_num IS NOT NULL
)
SELECT v.stg_call_raw_id, v.call_ref, v.source_system, v.version_no,
       v.load_ts AS valid_from, n.load_ts AS valid_to, n.call_ref IS NULL AS is_current,
       CASE WHEN v.version_no > 1 THEN concat_ws(',',
           CASE WHEN v.agent_num <> p.agent_num THEN 'agent_num' END,
           CASE WHEN v.call_date <> p.call_date THEN 'call_date' END,
           CASE WHEN v.start_ts <> p.start_ts THEN 'start_ts' END,
           CASE WHEN v.duration_sec <> p.duration_sec THEN 'duration_sec' END,
           CASE WHEN v.reason IS DISTINCT FROM p.reason THEN 'reason' END,
           CASE WHEN v.resolved_flag <> p.resolved_flag THEN 'resolved_flag' END
       ) END AS changed_fields
FROM versions v
LEFT JOIN versions p ON p.call_ref = v.call_ref AND p.version_no = v.version_no - 1
LEFT JOIN versions n ON n.call_ref = v.call_ref AND n.version_no = v.version_no + 1
