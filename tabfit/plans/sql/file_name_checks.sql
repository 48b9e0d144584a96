-- First reason each upload's file name is refused as a storage name (DuckDB).
SELECT upload_id, file_name, reason IS NULL AS safe, reason
FROM (
  SELECT upload_id, file_name,
         CASE WHEN file_name IS NULL OR length(file_name) = 0 THEN 'empty'
              WHEN contains(file_name, '/') OR contains(file_name, '\') THEN 'path separator'
              WHEN contains(file_name, '..') THEN 'parent reference'
              WHEN regexp_matches(file_name, '[*?\[\]{}]') THEN 'glob character'
         END AS reason
  FROM uploads
)
