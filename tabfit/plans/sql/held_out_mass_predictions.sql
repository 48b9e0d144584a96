-- Clipped mass predictions for held-out rows: needs views `clean` and `fit`.
SELECT c.upload_id, c.line_no, c.year, c.reclat, c.reclong, c.mass,
       greatest(exp(f.b0 + f.b1 * c.year + f.b2 * c.reclat + f.b3 * c.reclong) - 1, 0) AS clipped_prediction
FROM clean c, fit f
WHERE c.bucket >= 8000
