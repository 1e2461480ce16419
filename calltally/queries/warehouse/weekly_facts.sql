SELECT batch_week, call_ref, duration_sec, ingested_at >= batch_week AS from_batch,
       bool_or(ingested_at >= batch_week) OVER versions AS in_batch,
       bool_or(ingested_at < batch_week) OVER versions AS stored_before
FROM (SELECT DISTINCT date_trunc('week', ingested_at)::DATE AS batch_week FROM stg_call_raw)
JOIN stg_call_raw ON ingested_at < batch_week + 7 AND agent_num IS NOT NULL
WINDOW versions AS (PARTITION BY batch_week, call_ref)
QUALIFY row_number() OVER (versions ORDER BY load_ts DESC, stg_call_raw_id DESC) = 1
