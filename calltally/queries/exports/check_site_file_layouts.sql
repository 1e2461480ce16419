-- uses: site_records
SELECT file_name, site_name, deliveries,
       CASE WHEN header = [] THEN 'empty'
            WHEN NOT list_has_all(header, expected) THEN 'missing_columns'
            WHEN widths = [] THEN 'no_records'
            ELSE 'ok' END AS status,
       coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(header, name)], ','), '') AS missing_columns,
       len([name FOR name IN header IF NOT list_contains(expected, name)])::INTEGER AS extra_columns,
       len(widths) AS record_count,
       len([width FOR width IN widths IF width < len(header)]) AS short_records,
       len([width FOR width IN widths IF width > len(header)]) AS long_records
FROM (
    SELECT f.*,
           ['CallRef', 'AgentID', 'CallDate', 'StartTime', 'DurationSec', 'Reason', 'Resolved', 'LoadTimestamp'] AS expected,
           coalesce(first(r.fields) FILTER (r.record_no = 0), []) AS header,
           coalesce(list(len(r.fields)) FILTER (r.record_no > 0), []) AS widths
    FROM (SELECT file_name, site_name, count(*) AS deliveries FROM site_export_files GROUP BY ALL) f
    LEFT JOIN site_records r ON r.file_name = f.file_name
    GROUP BY f.file_name, f.site_name, f.deliveries
)
