-- The cleaned, labelled model table: needs view `clean`.
SELECT upload_id, line_no, year, reclat, reclong, mass, log_mass FROM clean
