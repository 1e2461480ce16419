-- uses: calls, corrected_calls
SELECT call_date, agent_num,
       count(*) FILTER (side = 'old') AS old_calls,
       count(*) FILTER (side = 'new') AS new_calls,
       coalesce(sum(duration_sec) FILTER (side = 'old'), 0)::BIGINT AS old_duration_sec,
       coalesce(sum(duration_sec) FILTER (side = 'new'), 0)::BIGINT AS new_duration_sec,
       count(*) FILTER (side = 'old' AND resolved_flag) AS old_resolved,
       count(*) FILTER (side = 'new' AND resolved_flag) AS new_resolved
FROM (
    SELECT 'old' AS side, call_date, agent_num, duration_sec, resolved_flag FROM calls
    UNION ALL
    SELECT 'new', call_date, agent_num, duration_sec, resolved_flag FROM corrected_calls
)
GROUP BY call_date, agent_num
HAVING old_calls <> new_calls OR old_duration_sec <> new_duration_sec OR old_resolved <> new_resolved
