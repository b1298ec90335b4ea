-- The regional cohort with the rates known before its day.
-- uses: described_appointments, history_rates_prior
SELECT row_id, appt_date, no_show, nsp_p, nsp_p_g, sex, district, specialty, visit_type, professional_type,
  age_band, month_name, day_name, appt_hour, lead_weeks
FROM described_appointments JOIN history_rates_prior USING (site, patient_id, appt_date, specialty)
WHERE site = 'regional' AND appt_hour BETWEEN 8 AND 17 AND lead_weeks BETWEEN 0 AND 10
