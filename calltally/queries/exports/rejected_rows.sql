-- uses: screened_rows
SELECT source, line_no, reject_reason,
       CASE reject_reason
            WHEN 'bad_agent_id' THEN raw.agent_id
            WHEN 'bad_duration' THEN raw.duration_sec
            WHEN 'bad_resolved' THEN raw.resolved
            WHEN 'missing_call_ref' THEN raw.call_ref
            WHEN 'bad_call_date' THEN raw.call_date
            WHEN 'bad_start_time' THEN raw.start_time
            ELSE raw.load_timestamp END AS bad_value
FROM screened_rows
WHERE reject_reason IS NOT NULL
