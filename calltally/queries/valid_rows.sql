-- uses: screened_rows
SELECT source, feed_no, line_no, call_ref, agent_num, day AS call_date, start_ts, seconds AS duration_sec,
       note AS reason, flag AS resolved, load_ts
FROM screened_rows
WHERE reject_reason IS NULL
