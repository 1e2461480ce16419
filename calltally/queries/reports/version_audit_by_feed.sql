SELECT call_ref, source_system, count(*) AS feed_version_count, max(load_ts) AS latest_load_ts, version_count
FROM stg_call_raw
JOIN (SELECT call_ref, count(*) AS version_count FROM stg_call_raw GROUP BY ALL HAVING count(*) > 1) USING (call_ref)
GROUP BY ALL
