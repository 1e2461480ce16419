-- uses: related_calls
SELECT call_date, count(*) AS unmapped_call_count, count(DISTINCT agent_num) AS unmapped_agent_count
FROM related_calls
WHERE unmapped
GROUP BY call_date
