-- Declared row counts against received and distinct lines per upload (DuckDB).
SELECT l.upload_id, u.declared_rows, count(*) AS received_rows, count(DISTINCT l.line_no) AS distinct_lines,
       count(*) - count(DISTINCT l.line_no) AS repeated_rows,
       CASE WHEN u.declared_rows IS NULL THEN 'undeclared'
            WHEN u.declared_rows = count(DISTINCT l.line_no) THEN 'match' ELSE 'mismatch' END AS status
FROM landings l LEFT JOIN uploads u ON u.upload_id = l.upload_id
GROUP BY l.upload_id, u.declared_rows
