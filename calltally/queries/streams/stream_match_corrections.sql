SELECT c.stg_call_raw_id AS correction_id, o.stg_call_raw_id AS original_id, c.call_ref,
       (epoch_us(c.load_ts) - epoch_us(o.load_ts)) // 1000000 AS delay_sec,
       c.duration_sec::BIGINT - o.duration_sec AS duration_change_sec
FROM stg_call_raw c
JOIN stg_call_raw o ON o.call_ref = c.call_ref AND c.load_ts BETWEEN o.load_ts AND o.load_ts + INTERVAL 30 DAY
WHERE c.source_system = 'qa_corrections' AND o.source_system = 'enterprise'
