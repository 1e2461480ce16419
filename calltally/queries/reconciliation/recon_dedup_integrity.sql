-- uses: calls
SELECT *, if(row_count = distinct_call_refs, 'PASS', 'FAIL - duplicate call_ref present') AS dedup_integrity
FROM (
    SELECT 'fact_call_clean', count(*), count(DISTINCT call_ref) FROM calls
    UNION ALL
    SELECT 'stg_call_raw', count(*), count(DISTINCT call_ref) FROM stg_call_raw
) counts (table_name, row_count, distinct_call_refs)
