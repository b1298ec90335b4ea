-- The children's hospital's assembled rows.
-- uses: trial_assembled
SELECT * EXCLUDE (table_no, sheet_site, estado_cita), estado_cita FROM trial_assembled WHERE sheet_site = 'pediatric'
