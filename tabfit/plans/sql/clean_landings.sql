-- Clean catalogue rows with the log-mass label and the md5 split bucket (DuckDB).
SELECT upload_id, line_no, record_id, rec_class, year, reclat, reclong, mass,
       CASE WHEN mass = -1 THEN -'Infinity'::DOUBLE WHEN mass < -1 THEN NULL ELSE ln(mass + 1) END AS log_mass,
       CAST(('0x' || substr(md5('42:' || CAST(upload_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS bucket
FROM landings
WHERE year > 1900
  AND year IS NOT NULL
  AND reclat IS NOT NULL AND NOT isnan(reclat)
  AND reclong IS NOT NULL AND NOT isnan(reclong)
  AND mass IS NOT NULL AND NOT isnan(mass)
