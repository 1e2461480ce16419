SELECT call_ref, len(feeds) AS version_count, array_to_string(feeds, ', ') AS sources_seen
FROM (
    SELECT call_ref, list(source_system ORDER BY load_ts DESC, stg_call_raw_id DESC) AS feeds
    FROM stg_call_raw
    GROUP BY call_ref
)
WHERE len(feeds) > 1
