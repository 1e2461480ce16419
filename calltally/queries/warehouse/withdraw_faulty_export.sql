-- uses: calls
WITH faulty AS (
    SELECT source_system, load_ts FROM calls GROUP BY ALL ORDER BY count(*) DESC, load_ts DESC, source_system LIMIT 1
), rebuilt AS (
    SELECT * FROM stg_call_raw ANTI JOIN faulty USING (source_system, load_ts)
    WHERE agent_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, stg_call_raw_id DESC) = 1
)
SELECT call_ref, CASE WHEN n.load_ts IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       o.source_system AS old_source, o.load_ts AS old_load_ts, o.agent_num AS old_agent_num,
       o.call_date AS old_call_date, o.duration_sec AS old_duration_sec,
       n.source_system AS new_source, n.load_ts AS new_load_ts, n.agent_num AS new_agent_num,
       n.call_date AS new_call_date, n.duration_sec AS new_duration_sec
FROM (FROM calls SEMI JOIN faulty USING (source_system, load_ts)) o
LEFT JOIN rebuilt n USING (call_ref)
