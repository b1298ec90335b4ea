-- The referral centre's complete appointments.
SELECT * FROM (
  SELECT row_id, nullif(nullif(rut, ''), 'nan') AS patient_id, fechadenac AS birth_date,
    nullif(nullif(sexo, ''), 'nan') AS sex, nullif(nullif(comuna, ''), 'nan') AS district,
    nullif(nullif(prevision, ''), 'nan') AS insurance, nullif(nullif(especialidad, ''), 'nan') AS specialty,
    nullif(nullif(tipoatencion, ''), 'nan') AS visit_type,
    nullif(nullif(tipoprofesional, ''), 'nan') AS professional_type,
    nullif(nullif(codigoprestacion, ''), 'nan') AS service_code, fechacita AS appt_date,
    CASE WHEN regexp_full_match(horacita, '(\d{4}-\d\d-\d\d )?([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    THEN epoch(try_cast(split_part(horacita, ' ', -1) AS TIME))::INT END AS appt_sec,
    nullif(nullif(estadocita, ''), 'nan') AS status
  FROM referral_extracts)
WHERE COLUMNS(*) IS NOT NULL
