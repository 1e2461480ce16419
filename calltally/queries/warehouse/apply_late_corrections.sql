-- uses: screened_rows, valid_rows, calls, corrected_calls
SELECT l.line_no, l.call_ref,
       CASE WHEN l.reject_reason IS NOT NULL THEN 'rejected'
            WHEN EXISTS (
                SELECT 1 FROM valid_rows v
                WHERE v.source = l.source AND v.call_ref = l.call_ref
                  AND (v.load_ts > l.load_ts OR (v.load_ts = l.load_ts AND v.line_no > l.line_no))
            ) THEN 'superseded'
            WHEN o.call_ref IS NULL THEN 'inserted'
            WHEN l.load_ts < o.load_ts THEN 'stale'
            ELSE 'replaced' END AS outcome,
       o.call_date AS old_call_date, o.duration_sec AS old_duration_sec,
       n.call_date AS new_call_date, n.duration_sec AS new_duration_sec
FROM screened_rows l
LEFT JOIN calls o ON o.call_ref = l.call_ref
LEFT JOIN corrected_calls n ON n.call_ref = l.call_ref
WHERE l.source = 'qa_corrections'
