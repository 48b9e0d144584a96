-- Every landings row the cleaning drops, with the first rule that dropped it (DuckDB).
SELECT upload_id, line_no, record_id, reason FROM (
  SELECT upload_id, line_no, record_id,
         CASE WHEN year IS NULL THEN 'year missing'
              WHEN year <= 1900 THEN 'year not after 1900'
              WHEN reclat IS NULL OR isnan(reclat) THEN 'reclat missing'
              WHEN reclong IS NULL OR isnan(reclong) THEN 'reclong missing'
              WHEN mass IS NULL OR isnan(mass) THEN 'mass missing'
         END AS reason
  FROM landings
) WHERE reason IS NOT NULL
