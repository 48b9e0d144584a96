-- Least squares of log_mass on (year, reclat, reclong) over the training rows of `clean`,
-- solved in closed form from population covariances (3 x 3 adjugate). One row.
WITH m AS (
  SELECT count(*) AS n, avg(year) AS mx1, avg(reclat) AS mx2, avg(reclong) AS mx3, avg(log_mass) AS my,
         var_pop(log_mass) AS vy,
         var_pop(year) AS a11, covar_pop(year, reclat) AS a12, covar_pop(year, reclong) AS a13,
         var_pop(reclat) AS a22, covar_pop(reclat, reclong) AS a23, var_pop(reclong) AS a33,
         covar_pop(year, log_mass) AS c1, covar_pop(reclat, log_mass) AS c2, covar_pop(reclong, log_mass) AS c3
  FROM clean WHERE bucket < 8000
), d AS (
  SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det FROM m
), b AS (
  SELECT *,
    ((a22 * a33 - a23 * a23) * c1 + (a13 * a23 - a12 * a33) * c2 + (a12 * a23 - a13 * a22) * c3) / det AS b1,
    ((a13 * a23 - a12 * a33) * c1 + (a11 * a33 - a13 * a13) * c2 + (a12 * a13 - a11 * a23) * c3) / det AS b2,
    ((a12 * a23 - a13 * a22) * c1 + (a12 * a13 - a11 * a23) * c2 + (a11 * a22 - a12 * a12) * c3) / det AS b3
  FROM d
)
SELECT *, my - b1 * mx1 - b2 * mx2 - b3 * mx3 AS b0 FROM b
