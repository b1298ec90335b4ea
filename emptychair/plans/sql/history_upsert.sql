-- The regional history with the extract rows behind each fact.
-- uses: consolidate_regional
SELECT patient_id, appt_date, specialty, (confirmed_at IS NULL)::INT AS no_show, count(*) AS n_source_rows,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM consolidate_regional JOIN regional_extracts USING (row_id)
GROUP BY ALL
