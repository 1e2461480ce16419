SELECT file_name, site_name, line_no - 1 AS record_no,
       [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
FROM (
    SELECT file_name, site_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT DISTINCT file_name, site_name,
               regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM site_export_files
    )
)
