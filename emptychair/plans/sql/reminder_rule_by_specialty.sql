-- The outcome of reminding everyone with a prior rate of at least 0.51.
-- uses: history_rates_prior
SELECT site, specialty, count(*) AS n,
  count(*) FILTER (nsp_p_g >= 0.51::DOUBLE AND no_show = 1) AS tp,
  count(*) FILTER (nsp_p_g >= 0.51::DOUBLE AND no_show = 0) AS fp,
  count(*) FILTER (nsp_p_g < 0.51::DOUBLE AND no_show = 1) AS fn,
  tp / nullif(tp + fn, 0) * (1 - (tp + fp) / n) AS cost_effectiveness
FROM appointments_all_sites JOIN history_rates_prior USING (site, patient_id, appt_date, specialty)
WHERE no_show IS NOT NULL AND appt_sec BETWEEN 8 * 3600 AND 18 * 3600 - 1
GROUP BY site, specialty
