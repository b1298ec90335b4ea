-- The regional prior rates that differ with and without the latest delivery.
-- uses: history_upsert, history_rates_prior
WITH earlier AS (
  SELECT * FROM history_upsert WHERE first_loaded_at < (SELECT max(loaded_at) FROM regional_extracts)),
stored AS (
  SELECT v.patient_id, v.appt_date, v.specialty,
    count(h.no_show) FILTER (h.specialty = v.specialty) AS visits,
    coalesce(avg(h.no_show) FILTER (h.specialty = v.specialty), 0.5) AS nsp_p,
    count(h.no_show) AS visits_g, coalesce(avg(h.no_show), 0.5) AS nsp_p_g
  FROM (SELECT DISTINCT patient_id, appt_date, specialty FROM earlier) v
  LEFT JOIN earlier h ON h.patient_id = v.patient_id AND h.appt_date < v.appt_date
  GROUP BY ALL)
SELECT patient_id, appt_date, specialty, if(s.visits IS NULL, 'insert', 'update') AS change_kind,
  a.visits, a.nsp_p, a.visits_g, a.nsp_p_g
FROM history_rates_prior a LEFT JOIN stored s USING (patient_id, appt_date, specialty)
WHERE a.site = 'regional'
  AND (a.visits, a.nsp_p, a.visits_g, a.nsp_p_g) IS DISTINCT FROM (s.visits, s.nsp_p, s.visits_g, s.nsp_p_g)
