-- uses: related_calls
SELECT call_date,
       count(*) AS total_calls,
       count(known_manager_id) AS team_calls,
       count(*) FILTER (unmapped) AS unmapped_calls,
       count(*) FILTER (NOT unmapped AND manager_id IS NULL) AS no_manager_calls,
       count(manager_id) - count(known_manager_id) AS unknown_manager_calls,
       team_calls + unmapped_calls = total_calls AS balanced
FROM related_calls
GROUP BY call_date
