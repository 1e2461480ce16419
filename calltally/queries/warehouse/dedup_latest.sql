-- uses: calls
SELECT call_ref, agent_num, call_date, start_ts, duration_sec, reason, resolved_flag,
       source_system AS winning_source, load_ts
FROM calls
