SELECT *
FROM stg_call_raw
WHERE agent_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, stg_call_raw_id DESC) = 1
