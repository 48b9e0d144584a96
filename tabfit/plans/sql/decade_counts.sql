-- Fell / found / unknown and known-mass records per decade of the current catalogue: needs view `catalogue`.
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       count(*) FILTER (WHERE fall = 'Fell') AS fell,
       count(*) FILTER (WHERE fall = 'Found') AS found,
       count(*) FILTER (WHERE fall IS NULL OR fall NOT IN ('Fell', 'Found')) AS unknown,
       count(*) FILTER (WHERE mass IS NOT NULL AND NOT isnan(mass) AND NOT isinf(mass)) AS with_mass
FROM catalogue WHERE year IS NOT NULL
GROUP BY 1
