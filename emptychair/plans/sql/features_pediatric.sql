-- The booked children's cohort with the inclusive rates of its day.
-- uses: booked_history_rates, service_and_staff_classes
SELECT row_id, booking_id, h.no_show AS history_no_show, a.no_show, nsp_p, nsp_p_g, sex, district, insurance,
  specialty, visit_type, service_class, staff_class, age_band, month_name, day_name, appt_hour, lead_weeks
FROM described_bookings a JOIN booked_history_rates h USING (site, patient_id, appt_date, specialty)
JOIN service_and_staff_classes USING (row_id)
WHERE a.no_show IS NOT NULL AND age BETWEEN 0 AND 15 AND appt_hour BETWEEN 8 AND 17 AND lead_weeks BETWEEN 0 AND 10
