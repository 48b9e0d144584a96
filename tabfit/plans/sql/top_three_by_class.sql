-- Three heaviest records per trimmed class of the current catalogue: needs view `catalogue`.
SELECT rec_class, CAST(rk AS INTEGER) AS rank, record_id, name, mass FROM (
  SELECT trim(rec_class) AS rec_class, record_id, name, mass,
         row_number() OVER (PARTITION BY trim(rec_class) ORDER BY mass DESC, record_id ASC) AS rk
  FROM catalogue
  WHERE rec_class IS NOT NULL AND mass IS NOT NULL AND NOT isnan(mass) AND NOT isinf(mass)
) WHERE rk <= 3
