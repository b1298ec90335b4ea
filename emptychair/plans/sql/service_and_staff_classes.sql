-- The kind of service and staff of each children's appointment.
-- uses: consolidate_pediatric
SELECT row_id, service_code,
  CASE WHEN service_code IN ('101111', '101112', '101113', '903001') THEN 'ConsultaMedica'
    WHEN service_code IN ('903002', '903303', '102001', '102005', '102006', '102007', '1101004', '1101011',
      '1101041', '1101043', '1101045', '1201009', '1301008', '1301009') THEN 'ConsultaNoMedica'
    WHEN service_code IN ('305048', '901005', '1101009', '1101010', '1701003', '1701006', '1701045', '1707002',
      '1901030', '2701013', '2701015', '2702001', 'AA09A3', 'AA09A4', 'Estudio') THEN 'Procedimiento'
    ELSE 'OTRO' END AS service_class,
  professional_type,
  CASE WHEN professional_type IN ('Médico', 'Médico Cirujano', 'Odontólogo/Dentista', 'Cirujano(a) Dentista',
      'Ginecólogo(a)', 'Psiquiatra') THEN 'Medico'
    WHEN professional_type IN ('Enfermera (o)', 'Psicólogo (a)', 'Kinesiólogo (a)', 'Fonoaudiólogo (a)',
      'Tecnólogo Médico', 'Nutricionista', 'Terapeuta Ocupacional', 'Asistente Social', 'Técnico Paramédico')
      THEN 'NoMedico'
    ELSE 'OTRO' END AS staff_class
FROM consolidate_pediatric
