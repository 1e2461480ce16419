-- uses: weekly_facts
SELECT batch_week, rows_read, rows_skipped,
       count(*) FILTER (NOT stored_before) AS calls_inserted,
       count(*) FILTER (stored_before AND from_batch) AS calls_replaced,
       count(*) FILTER (in_batch AND NOT from_batch) AS calls_kept,
       count(call_ref) AS fact_rows,
       coalesce(sum(duration_sec), 0)::BIGINT AS fact_duration_sec
FROM (
    SELECT date_trunc('week', ingested_at)::DATE AS batch_week,
           count(*) AS rows_read, count(*) - count(agent_num) AS rows_skipped
    FROM stg_call_raw
    GROUP BY ALL
)
LEFT JOIN weekly_facts USING (batch_week)
GROUP BY batch_week, rows_read, rows_skipped
