-- uses: calls
SELECT call_date,
       count(*) AS total_calls,
       count(*) FILTER (enterprise AND regional) AS in_both,
       count(*) FILTER (enterprise AND NOT regional) AS enterprise_only,
       count(*) FILTER (regional AND NOT enterprise) AS regional_only,
       count(*) FILTER (NOT (enterprise OR regional)) AS in_neither
FROM (
    SELECT call_date,
           call_ref IN (SELECT call_ref FROM stg_call_raw WHERE source_system = 'enterprise') AS enterprise,
           call_ref IN (SELECT call_ref FROM stg_call_raw WHERE source_system IN ('north_east', 'west_south')) AS regional
    FROM calls
)
GROUP BY call_date
