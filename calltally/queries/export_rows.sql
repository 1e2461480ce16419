SELECT 'north_east' AS source, 1 AS feed_no, * FROM export_north_east
UNION ALL SELECT 'west_south', 2, * FROM export_west_south
UNION ALL SELECT 'enterprise', 3, * FROM export_enterprise
UNION ALL SELECT 'qa_corrections', 4, * FROM export_qa_corrections
