-- Row counts per cleaning stage and training RMSE / R^2: needs views `clean` and `fit`.
SELECT (SELECT count(*) FROM landings) AS rows_read,
       (SELECT count(*) FROM landings WHERE year > 1900) AS rows_after_year,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean WHERE bucket < 8000) AS train_rows,
       (SELECT count(*) FROM clean WHERE bucket >= 8000) AS test_rows,
       (SELECT count(*) FROM clean c, fit f WHERE c.bucket >= 8000
          AND exp(f.b0 + f.b1 * c.year + f.b2 * c.reclat + f.b3 * c.reclong) - 1 < 0) AS clipped_rows,
       sqrt(avg(power(c.log_mass - (f.b0 + f.b1 * c.year + f.b2 * c.reclat + f.b3 * c.reclong), 2))) AS training_rmse,
       1 - sum(power(c.log_mass - (f.b0 + f.b1 * c.year + f.b2 * c.reclat + f.b3 * c.reclong), 2))
         / nullif(sum(power(c.log_mass - f.my, 2)), 0) AS training_r2
FROM clean c, fit f
WHERE c.bucket < 8000
