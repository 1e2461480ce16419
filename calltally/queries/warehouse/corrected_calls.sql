-- uses: calls, valid_rows
SELECT * FROM (
    SELECT call_ref, agent_num, call_date, duration_sec, resolved_flag, load_ts, NULL AS line_no FROM calls
    UNION ALL
    SELECT call_ref, agent_num, call_date, duration_sec, resolved, load_ts, line_no
    FROM valid_rows
    WHERE source = 'qa_corrections'
)
QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, line_no DESC NULLS LAST) = 1
