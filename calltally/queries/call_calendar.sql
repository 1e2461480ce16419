-- uses: calls
SELECT unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY))::DATE AS date_key FROM calls
