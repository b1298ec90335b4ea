-- The known spellings of yes and no.
SELECT true AS flag,
  unnest(['Sí', 'Si', 'SI', '1', '1.0', 'ENVIADO', 'ENVIADOS', 'Listo', 'LISTO', 'listo', 'VERDADERO']) AS token
UNION ALL
SELECT false,
  unnest(['No', 'NO', '0', '0.0', 'FALSO', 'NO ENVIADO', 'Problemas con Plataforma', 'RED FIJA', 'SOLO RED FIJA',
    'SIN TELEFONO', 'NO ENVIADO, PACIENTE CANCELA', 'NO ENVIADO, PCTE CANCELA CITA', 'NO ENVIADO, RED FIJA'])
