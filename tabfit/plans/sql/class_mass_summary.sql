-- Records, known masses, total kg, lower-median and max grams and fell share per trimmed class: needs view `catalogue`.
SELECT trim(rec_class) AS rec_class,
       count(*) AS records,
       count(*) FILTER (WHERE mass IS NOT NULL AND NOT isnan(mass) AND NOT isinf(mass)) AS with_mass,
       coalesce(sum(mass) FILTER (WHERE mass IS NOT NULL AND NOT isnan(mass) AND NOT isinf(mass)) / 1000.0, 0.0) AS total_mass_kg,
       quantile_disc(mass, 0.5) FILTER (WHERE mass IS NOT NULL AND NOT isnan(mass) AND NOT isinf(mass)) AS median_mass_g,
       max(mass) FILTER (WHERE mass IS NOT NULL AND NOT isnan(mass) AND NOT isinf(mass)) AS max_mass_g,
       CAST(count(*) FILTER (WHERE fall = 'Fell') AS DOUBLE) / nullif(count(*) FILTER (WHERE fall IN ('Fell', 'Found')), 0) AS fell_share
FROM catalogue
GROUP BY 1
