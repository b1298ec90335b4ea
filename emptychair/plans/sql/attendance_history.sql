-- All sites' distinct outcomes per patient, day and specialty.
-- uses: appointments_all_sites
SELECT DISTINCT site, patient_id, appt_date, specialty, no_show FROM appointments_all_sites WHERE no_show IS NOT NULL
