-- uses: calls
SELECT call_date,
       coalesce(early.calls, 0) AS first_calls, coalesce(final.calls, 0) AS final_calls,
       early.mean_sec AS first_avg_handle_time_sec, final.mean_sec AS final_avg_handle_time_sec
FROM (
    SELECT call_date, count(*) AS calls, avg(duration_sec) AS mean_sec
    FROM (
        SELECT report_date, call_date, duration_sec
        FROM (SELECT DISTINCT call_ref, call_date AS report_date FROM stg_call_raw)
        JOIN stg_call_raw USING (call_ref)
        WHERE agent_num IS NOT NULL AND ingested_at < report_date + 2
        QUALIFY row_number() OVER (PARTITION BY report_date, call_ref ORDER BY load_ts DESC, stg_call_raw_id DESC) = 1
    )
    WHERE call_date = report_date
    GROUP BY call_date
) early
FULL JOIN (SELECT call_date, count(*) AS calls, avg(duration_sec) AS mean_sec FROM calls GROUP BY ALL) final USING (call_date)
