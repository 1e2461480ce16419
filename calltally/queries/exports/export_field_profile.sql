-- uses: export_rows
SELECT source, field_name,
       count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (regexp_matches(value, '^[\pZ\t-\r\x{85}]|[\pZ\t-\r\x{85}]$')) AS padded_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM export_rows UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (call_ref, agent_id, call_date, start_time, duration_sec, reason, resolved, load_timestamp)
)
GROUP BY source, field_name
