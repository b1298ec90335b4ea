-- The first row of each id, recoded.
-- uses: trial_ids, yes_no_spellings
SELECT uid, site, rut_paciente, apellidos_paciente, fecha_nacimiento,
  CASE WHEN t.sexo IN ('Mujer', 'F') THEN 'femenino' WHEN t.sexo IN ('Hombre', 'M') THEN 'masculino' END AS sexo,
  especialidad, fecha_cita, appt_sec, predicted_as_nsp, arm, estado_cita,
  (SELECT flag FROM yes_no_spellings WHERE token = t.nsp) AS nsp, attempts, comentario,
  (SELECT flag FROM yes_no_spellings WHERE token = t.message_sent) AS message_sent,
  (SELECT flag FROM yes_no_spellings WHERE token = t.recorded) AS recorded,
  (SELECT flag FROM yes_no_spellings WHERE token = t.action_received) AS action_received,
  timing, helped, obs, no_show_reason, liked_method, interview_answered
FROM trial_ids t WHERE uid IS NOT NULL AND place = 1
