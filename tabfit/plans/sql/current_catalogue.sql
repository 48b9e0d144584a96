-- Latest version of each record_id (received_at, then upload_id, then line_no) with its version count (DuckDB).
SELECT record_id, upload_id, line_no, name, rec_class, mass, fall, year, reclat, reclong, received_at,
       (SELECT count(*) FROM (SELECT DISTINCT upload_id, line_no FROM landings l2 WHERE l2.record_id = l.record_id)) AS versions
FROM landings l
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1
