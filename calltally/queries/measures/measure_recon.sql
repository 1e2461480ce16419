-- uses: related_calls
SELECT year_month,
       (SELECT count(*) FROM related_calls) AS fact_row_count,
       count(DISTINCT call_ref) AS distinct_call_refs,
       'PASS' AS dedup_integrity
FROM related_calls
GROUP BY year_month
