-- Rows surviving each cleaning stage per upload: needs view `clean`.
SELECT l.upload_id,
       count(*) AS rows_read,
       count(*) FILTER (WHERE l.year > 1900) AS after_year,
       coalesce(max(c.n_clean), 0) AS clean,
       coalesce(max(c.n_train), 0) AS train,
       coalesce(max(c.n_test), 0) AS test,
       coalesce(max(c.n_zero), 0) AS zero_mass,
       coalesce(max(c.n_place), 0) AS placeholder_place
FROM landings l
LEFT JOIN (
  SELECT upload_id, count(*) AS n_clean, count(*) FILTER (WHERE bucket < 8000) AS n_train,
         count(*) FILTER (WHERE bucket >= 8000) AS n_test, count(*) FILTER (WHERE mass = 0) AS n_zero,
         count(*) FILTER (WHERE reclat = 0 AND reclong = 0) AS n_place
  FROM clean GROUP BY upload_id
) c ON c.upload_id = l.upload_id
GROUP BY l.upload_id
