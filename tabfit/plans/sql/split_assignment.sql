-- Train/test side of every clean row: needs view `clean`.
SELECT upload_id, line_no, CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN bucket >= 8000 THEN 'test' ELSE 'train' END AS side
FROM clean
