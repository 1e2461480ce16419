SELECT source_system, load_ts::DATE AS load_date,
       count(*) AS row_count,
       count(*) - count(agent_num) AS no_agent_rows,
       count(*) - count(nullif(reason, '')) AS missing_reason_rows,
       count(*) FILTER (ingested_at > load_ts + INTERVAL 24 HOUR) AS late_rows,
       max(ingested_at) AS last_ingested_at
FROM stg_call_raw
GROUP BY ALL
