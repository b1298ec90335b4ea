-- The children's cohort, booked or not, with the inclusive rates of its day.
-- uses: described_appointments, history_rates, service_and_staff_classes
SELECT row_id, h.no_show AS history_no_show, a.no_show, nsp_p, nsp_p_g, sex, district, insurance, specialty,
  visit_type, service_class, staff_class, age_band, month_name, day_name, appt_hour
FROM described_appointments a JOIN history_rates h USING (site, patient_id, appt_date, specialty)
JOIN service_and_staff_classes USING (row_id)
WHERE site = 'pediatric' AND a.no_show IS NOT NULL AND age BETWEEN 0 AND 15 AND appt_hour BETWEEN 8 AND 17
