-- The assembled rows with their id and their place among the rows of that id.
-- uses: trial_assembled
SELECT *, row_number() OVER (PARTITION BY uid ORDER BY table_no, row_id) AS place
FROM (
  SELECT *,
    CASE establecimiento WHEN 'Hospital Regional Valdumbre' THEN 'regional'
      WHEN 'Hospital Infantil Lunaval' THEN 'pediatric' WHEN 'Centro Médico Orzavén' THEN 'referral' END AS site,
    site || '_' || md5(rut_paciente)[:5] || '_' || strftime(fecha_cita + to_seconds(appt_sec), '%Y%-m%-d%-H%-M') AS uid
  FROM trial_assembled)
