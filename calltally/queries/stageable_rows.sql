-- uses: screened_rows
SELECT row_number() OVER (ORDER BY feed_no, line_no) AS arrival_no,
       call_ref, coalesce(raw.agent_id, '') AS agent_id_raw, agent_num, day AS call_date, start_ts,
       seconds AS duration_sec, note AS reason, flag AS resolved_flag, load_ts, source AS source_system, line_no
FROM screened_rows
WHERE other_fault IS NULL
  AND length(call_ref) <= 20 AND length(coalesce(raw.agent_id, '')) <= 20 AND length(coalesce(note, '')) <= 100
