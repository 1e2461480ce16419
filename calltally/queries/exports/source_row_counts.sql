SELECT 'north_east' AS source, count(*) AS row_count FROM export_north_east
UNION ALL SELECT 'west_south', count(*) FROM export_west_south
UNION ALL SELECT 'enterprise', count(*) FROM export_enterprise
UNION ALL SELECT 'qa_corrections', count(*) FROM export_qa_corrections
UNION ALL SELECT 'org_chart', count(*) FROM org_chart
UNION ALL SELECT 'manager_reference', count(*) FROM manager_reference
