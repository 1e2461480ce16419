SELECT source_system, lag_days,
       count(*) AS row_count,
       count(*) FILTER (outdated) AS outdated_rows,
       sum(count(*)) OVER (feed ORDER BY lag_days) / sum(count(*)) OVER feed AS cumulative_share
FROM (
    SELECT source_system, (ingested_at::DATE - call_date)::INTEGER AS lag_days,
           load_ts < max(load_ts) OVER (PARTITION BY call_ref ORDER BY stg_call_raw_id) AS outdated
    FROM stg_call_raw
)
GROUP BY source_system, lag_days
WINDOW feed AS (PARTITION BY source_system)
