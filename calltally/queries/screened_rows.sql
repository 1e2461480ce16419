-- uses: export_rows
SELECT *,
       CASE WHEN agent_num IS NULL THEN 'bad_agent_id' ELSE other_fault END AS reject_reason
FROM (
    SELECT source, feed_no, line_no, e AS raw, call_ref,
           try_cast(regexp_extract(e.agent_id, '[0-9]+') AS BIGINT) AS agent_num,
           CASE WHEN strftime(try_strptime(e.call_date, '%Y-%m-%d'), '%Y-%m-%d') = e.call_date AND e.call_date >= '0001'
                THEN try_cast(e.call_date AS DATE) END AS day,
           CASE WHEN strftime(try_cast(e.start_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = e.start_time
                     AND length(e.start_time) = 19 AND e.start_time >= '0001'
                THEN try_cast(e.start_time AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(e.duration_sec, '[[:space:]]*[-+]?[0-9]+[[:space:]]*')
                THEN try_cast(regexp_extract(e.duration_sec, '-?[0-9]+') AS INTEGER) END AS seconds,
           regexp_replace(nullif(e.reason, ''), '^[\pZ\t-\r\x1C-\x1F\x{85}]+|[\pZ\t-\r\x1C-\x1F\x{85}]+$', '', 'g') AS note,
           CASE WHEN regexp_full_match(e.resolved, '[[:space:]]*[-+]?[0-9]+[[:space:]]*')
                THEN try_cast(regexp_extract(e.resolved, '-?[0-9]+') AS INTEGER) <> 0 END AS flag,
           CASE WHEN strftime(try_cast(e.load_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = e.load_timestamp
                     AND length(e.load_timestamp) = 19 AND e.load_timestamp >= '0001'
                THEN try_cast(e.load_timestamp AS TIMESTAMP) END AS load_ts,
           CASE WHEN seconds IS NULL THEN 'bad_duration'
                WHEN flag IS NULL THEN 'bad_resolved'
                WHEN coalesce(call_ref, '') = '' THEN 'missing_call_ref'
                WHEN day IS NULL THEN 'bad_call_date'
                WHEN start_ts IS NULL THEN 'bad_start_time'
                WHEN load_ts IS NULL THEN 'bad_load_timestamp' END AS other_fault
    FROM export_rows e
)
