-- The three base sheets stacked, each row with its key.
WITH stacked AS (
  SELECT 1 AS table_no, 'regional' AS sheet_site, row_id, dac_correlativo AS appt_no, establecimiento,
    nullif(nullif(rut, ''), 'nan') || '-' || nullif(nullif(dv, ''), 'nan') AS patient, apellido_paciente AS surnames,
    fechanac AS fecha_nacimiento, sexo, especialidad, fecha_cita, hora_cita
  FROM trial_regional
  UNION ALL
  SELECT 2, 'pediatric', row_id, appt_rowid, establecimiento, rutpaciente,
    nullif(nullif(pacienteappaterno, ''), 'nan') || ' ' || nullif(nullif(pacienteapmaterno, ''), 'nan'),
    fechadenac, sexo, especialidad, fechacita, horacita
  FROM trial_pediatric
  UNION ALL
  SELECT 3, 'referral', row_id, NULL, establecimiento, rut,
    nullif(nullif(pacienteappaterno, ''), 'nan') || ' ' || nullif(nullif(pacienteapmaterno, ''), 'nan'),
    fechadenac, sexo, especialidad, fechacita, horacita
  FROM trial_referral)
SELECT table_no, sheet_site, row_id, nullif(nullif(establecimiento, ''), 'nan') AS establecimiento,
  nullif(nullif(patient, ''), 'nan') AS rut_paciente, nullif(nullif(surnames, ''), 'nan') AS apellidos_paciente,
  fecha_nacimiento, nullif(nullif(sexo, ''), 'nan') AS sexo, nullif(nullif(especialidad, ''), 'nan') AS especialidad,
  fecha_cita,
  CASE WHEN regexp_full_match(hora_cita, '(\d{4}-\d\d-\d\d )?([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    THEN epoch(try_cast(split_part(hora_cita, ' ', -1) AS TIME))::INT END AS appt_sec,
  if(sheet_site = 'referral', json_array(rut_paciente, fecha_cita, appt_sec), json_array(appt_no))::VARCHAR AS key
FROM stacked
