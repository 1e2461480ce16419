-- uses: calls, unmapped_daily
SELECT u.*, unmapped_call_count / day_calls AS unmapped_call_pct
FROM unmapped_daily u
JOIN (SELECT call_date, count(*) AS day_calls FROM calls GROUP BY ALL) USING (call_date)
