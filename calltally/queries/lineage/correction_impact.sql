-- uses: related_calls
SELECT c.manager_id, c.year_month,
       count(*) AS corrected_calls,
       count(*) - count(o.call_ref) AS without_original,
       coalesce(sum(c.duration_sec::BIGINT - o.duration_sec), 0)::BIGINT AS net_change_sec,
       coalesce(sum(abs(c.duration_sec::BIGINT - o.duration_sec)), 0)::BIGINT AS absolute_change_sec,
       count(*) FILTER (c.agent_num <> o.agent_num) AS agent_changed,
       count(*) FILTER (c.call_date <> o.call_date) AS date_changed,
       count(*) FILTER (c.resolved_flag <> o.resolved_flag) AS outcome_changed
FROM related_calls c
LEFT JOIN (
    SELECT *
    FROM stg_call_raw
    WHERE agent_num IS NOT NULL AND source_system <> 'qa_corrections'
    QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, stg_call_raw_id DESC) = 1
) o ON o.call_ref = c.call_ref
WHERE c.source_system = 'qa_corrections'
GROUP BY c.manager_id, c.year_month
