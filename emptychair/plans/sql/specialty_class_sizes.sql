-- Patients and outcomes per site and specialty key.
-- uses: specialty_keys
SELECT site, specialty_key, count(DISTINCT specialty) AS n_spellings, count(DISTINCT patient_id) AS n_patients,
  count(*) FILTER (no_show = 0) AS n_attended, count(*) FILTER (no_show = 1) AS n_no_shows,
  avg(no_show) AS no_show_rate,
  count(*) / nullif(2 * n_attended, 0) AS weight_0, count(*) / nullif(2 * n_no_shows, 0) AS weight_1
FROM appointments_all_sites JOIN specialty_keys USING (specialty)
WHERE no_show IS NOT NULL
GROUP BY site, specialty_key
