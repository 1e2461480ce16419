-- uses: related_calls
SELECT agent_num, count(*) AS unmapped_call_count, min(call_date) AS first_call_date, max(call_date) AS last_call_date
FROM related_calls
WHERE unmapped
GROUP BY agent_num
