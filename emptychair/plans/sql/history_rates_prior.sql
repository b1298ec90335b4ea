-- Rates over strictly earlier days, by looking at every earlier row.
-- uses: attendance_history
SELECT v.site, v.patient_id, v.appt_date, v.specialty,
  count(h.no_show) FILTER (h.specialty = v.specialty) AS visits,
  coalesce(avg(h.no_show) FILTER (h.specialty = v.specialty), 0.5) AS nsp_p,
  count(h.no_show) AS visits_g, coalesce(avg(h.no_show), 0.5) AS nsp_p_g
FROM (SELECT DISTINCT * EXCLUDE (no_show) FROM attendance_history) v
LEFT JOIN attendance_history h ON h.site = v.site AND h.patient_id = v.patient_id AND h.appt_date < v.appt_date
GROUP BY ALL
