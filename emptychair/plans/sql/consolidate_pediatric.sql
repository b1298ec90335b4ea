-- The children's hospital's complete appointments, from both layouts.
SELECT * FROM (
  SELECT row_id, paid::VARCHAR AS patient_id, if(layout = 'new', fechadenac, fechanac) AS birth_date,
    nullif(nullif(sexo, ''), 'nan') AS sex, nullif(nullif(comuna, ''), 'nan') AS district,
    nullif(nullif(if(layout = 'new', plan_salud, prevision), ''), 'nan') AS insurance,
    nullif(nullif(especialidad, ''), 'nan') AS specialty,
    nullif(nullif(if(layout = 'new', tipoatencionsobreescrita, tipoatencion), ''), 'nan') AS visit_type,
    nullif(nullif(tipoprofesional, ''), 'nan') AS professional_type,
    nullif(nullif(if(layout = 'new', codigoprestacion, codprestacion), ''), 'nan') AS service_code,
    try_cast(regexp_extract(fechacita, '^(\d{4}-\d\d-\d\d)( |$)', 1) AS DATE) AS appt_date,
    CASE WHEN regexp_full_match(horacita, '(\d{4}-\d\d-\d\d )?([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    THEN epoch(try_cast(split_part(horacita, ' ', -1) AS TIME))::INT END AS appt_sec,
    nullif(nullif(estadocita, ''), 'nan') AS status
  FROM pediatric_extracts)
WHERE COLUMNS(*) IS NOT NULL
