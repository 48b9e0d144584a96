-- Monthly demand per nation and part type over the last year, and the mean of the 12 months before each (DuckDB).
WITH sold AS (
    SELECT n_name AS nation, p_type AS part_type, date_trunc('month', o_orderdate)::DATE AS month_start, sum(l_quantity) AS demand
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey JOIN part ON p_partkey = l_partkey
    WHERE isfinite(l_quantity) AND n_name IS NOT NULL AND p_type IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL),
latest AS (SELECT date_trunc('month', max(o_orderdate))::DATE AS m FROM orders),
series AS (SELECT DISTINCT nation, part_type FROM sold, latest WHERE month_start < m),
shown AS (SELECT nation, part_type, (m - to_months(i::INT))::DATE AS month_start, i FROM series, latest, range(13) r(i))
SELECT nation, part_type, month_start, CASE WHEN i > 0 THEN coalesce(demand, 0) END AS demand,
    (SELECT coalesce(sum(s.demand), 0) / 12 FROM sold s WHERE s.nation = shown.nation AND s.part_type = shown.part_type
     AND s.month_start < shown.month_start AND s.month_start >= shown.month_start - INTERVAL 12 MONTH) AS forecast
FROM shown LEFT JOIN sold USING (nation, part_type, month_start)
