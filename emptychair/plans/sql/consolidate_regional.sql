-- The regional hospital's complete appointments.
SELECT * FROM (
  SELECT row_id, nullif(nullif(rut, ''), 'nan') AS patient_id, fechanac AS birth_date,
    nullif(nullif(sexo, ''), 'nan') AS sex, nullif(nullif(comuna, ''), 'nan') AS district,
    nullif(regexp_extract(especialidad, '(?s)^(.*) - ', 1), '') AS specialty,
    nullif(nullif(tipo_atencion, ''), 'nan') AS visit_type,
    nullif(nullif(tipo_profesional, ''), 'nan') AS professional_type, fecha_cita AS appt_date,
    CASE WHEN regexp_full_match(hora_cita, '(\d{4}-\d\d-\d\d )?([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    THEN epoch(try_cast(split_part(hora_cita, ' ', -1) AS TIME))::INT END AS appt_sec,
    fecha_reserva AS booked_at, nullif(nullif(fecha_hora_confirmacion_cita, ''), 'nan') AS confirmed_at
  FROM regional_extracts)
WHERE COLUMNS(* EXCLUDE confirmed_at) IS NOT NULL
