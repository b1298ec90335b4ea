-- The referral cohort with the inclusive rates of its day.
-- uses: described_appointments, history_rates
SELECT row_id, h.no_show AS history_no_show, a.no_show, nsp_p, nsp_p_g, sex, district, insurance, specialty,
  visit_type, professional_type, age_band, month_name, day_name, appt_hour
FROM described_appointments a JOIN history_rates h USING (site, patient_id, appt_date, specialty)
WHERE site = 'referral' AND a.no_show IS NOT NULL AND appt_hour BETWEEN 8 AND 17
