-- Mean and sample standard deviation of each feature over clean rows: needs view `clean`.
SELECT 'year' AS feature, 0 AS feature_index, count(*) AS n, avg(year) AS mean, stddev_samp(year) AS std FROM clean
UNION ALL
SELECT 'reclat', 1, count(*), avg(reclat), stddev_samp(reclat) FROM clean
UNION ALL
SELECT 'reclong', 2, count(*), avg(reclong), stddev_samp(reclong) FROM clean
