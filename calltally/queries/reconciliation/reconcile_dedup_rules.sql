-- uses: dedup_first_seen, staged_export_calls
SELECT f.call_ref,
       CASE WHEN w.call_ref IS NULL THEN 'file_only' ELSE 'different' END AS status,
       CASE WHEN w.call_ref IS NOT NULL THEN concat_ws(',',
           CASE WHEN f.agent_num <> w.agent_num THEN 'agent_num' END,
           CASE WHEN f.call_date <> w.call_date THEN 'call_date' END,
           CASE WHEN f.start_ts <> w.start_ts THEN 'start_ts' END,
           CASE WHEN f.duration_sec <> w.duration_sec THEN 'duration_sec' END,
           CASE WHEN f.reason IS DISTINCT FROM w.reason THEN 'reason' END,
           CASE WHEN f.resolved <> w.resolved_flag THEN 'resolved' END,
           CASE WHEN f.load_ts <> w.load_ts THEN 'load_ts' END,
           CASE WHEN f.source <> w.source_system THEN 'source' END
       ) END AS differing_fields,
       f.source AS file_source, f.duration_sec AS file_duration_sec,
       w.source_system AS warehouse_source, w.duration_sec AS warehouse_duration_sec
FROM dedup_first_seen f
LEFT JOIN staged_export_calls w ON w.call_ref = f.call_ref
WHERE differing_fields IS DISTINCT FROM ''
