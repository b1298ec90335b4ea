-- All appointments with their age, calendar values and lead time.
-- uses: appointments_all_sites
SELECT *,
  (appt_date - birth_date) / 365.25::DOUBLE AS age,
  CASE WHEN age < 0 THEN NULL WHEN age < 0.5 THEN 'lactante' WHEN age < 5 THEN 'infante_1'
    WHEN age < 12 THEN 'infante_2' WHEN age < 18 THEN 'adolescente' WHEN age < 26 THEN 'joven'
    WHEN age < 59 THEN 'adulto' WHEN age < 100 THEN 'adulto mayor' END AS age_band,
  monthname(appt_date) AS month_name, dayname(appt_date) AS day_name, appt_sec // 3600 AS appt_hour,
  floor((epoch_us(appt_date::TIMESTAMP) - epoch_us(booked_at)) / 604800e6)::INT AS lead_weeks
FROM appointments_all_sites
