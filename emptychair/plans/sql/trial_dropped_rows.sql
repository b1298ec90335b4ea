-- The base rows that are not the first of an id, and why.
-- uses: trial_ids
SELECT 'trial_' || lost.sheet_site AS source_table, lost.row_id,
  CASE WHEN lost.site IS NULL THEN 'unknown_site' WHEN lost.uid IS NULL THEN 'missing_value'
    WHEN lost.rut_paciente = kept.rut_paciente AND lost.fecha_cita = kept.fecha_cita
      AND lost.appt_sec // 60 = kept.appt_sec // 60 THEN 'repeat'
    ELSE 'collision' END AS reason,
  lost.uid, 'trial_' || kept.sheet_site AS kept_table, kept.row_id AS kept_row_id
FROM trial_ids lost LEFT JOIN trial_ids kept ON lost.uid = kept.uid AND kept.place = 1
WHERE lost.uid IS NULL OR lost.place > 1
