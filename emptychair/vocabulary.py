"""Reference values and codes used in the sites' records. All are matched as exact strings."""

# Final appointment statuses, and the status of an upcoming appointment.
ATTENDED = "Atendido"
MISSED = "No Atendido"
OPEN = "Agendado"

# Cell values treated as null.
NULL_TOKENS = ("", "nan")

# Age bands as (name, inclusive lower bound, exclusive upper bound), in years.
AGE_BANDS = (
    ("lactante", 0, 0.5),
    ("infante_1", 0.5, 5),
    ("infante_2", 5, 12),
    ("adolescente", 12, 18),
    ("joven", 18, 26),
    ("adulto", 26, 59),
    ("adulto mayor", 59, 100),
)

# Default class for service codes and staff titles not listed below.
OTHER_CLASS = "OTRO"

# Billing codes of medical consultations, other consultations and procedures.
SERVICE_CLASSES = {
    "ConsultaMedica": ("101111", "101112", "101113", "903001"),
    "ConsultaNoMedica": (
        "903002",
        "903303",
        "102001",
        "102005",
        "102006",
        "102007",
        "1101004",
        "1101011",
        "1101041",
        "1101043",
        "1101045",
        "1201009",
        "1301008",
        "1301009",
    ),
    "Procedimiento": (
        "305048",
        "901005",
        "1101009",
        "1101010",
        "1701003",
        "1701006",
        "1701045",
        "1707002",
        "1901030",
        "2701013",
        "2701015",
        "2702001",
        "AA09A3",
        "AA09A4",
        "Estudio",
    ),
}

# Job titles of medical and non-medical staff.
STAFF_CLASSES = {
    "Medico": (
        "Médico",
        "Médico Cirujano",
        "Odontólogo/Dentista",
        "Cirujano(a) Dentista",
        "Ginecólogo(a)",
        "Psiquiatra",
    ),
    "NoMedico": (
        "Enfermera (o)",
        "Psicólogo (a)",
        "Kinesiólogo (a)",
        "Fonoaudiólogo (a)",
        "Tecnólogo Médico",
        "Nutricionista",
        "Terapeuta Ocupacional",
        "Asistente Social",
        "Técnico Paramédico",
    ),
}

# Values that trial staff enter for yes and no.
YES_NO = {
    True: (
        "Sí",
        "Si",
        "SI",
        "1",
        "1.0",
        "ENVIADO",
        "ENVIADOS",
        "Listo",
        "LISTO",
        "listo",
        "VERDADERO",
    ),
    False: (
        "No",
        "NO",
        "0",
        "0.0",
        "FALSO",
        "NO ENVIADO",
        "Problemas con Plataforma",
        "RED FIJA",
        "SOLO RED FIJA",
        "SIN TELEFONO",
        "NO ENVIADO, PACIENTE CANCELA",
        "NO ENVIADO, PCTE CANCELA CITA",
        "NO ENVIADO, RED FIJA",
    ),
}

# Spellings of a patient's sex in the trial sheets.
SEXES = {"femenino": ("Mujer", "F"), "masculino": ("Hombre", "M")}

# Full site names as they appear in the trial sheets.
SITE_NAMES = {
    "regional": ("Hospital Regional Valdumbre",),
    "pediatric": ("Hospital Infantil Lunaval",),
    "referral": ("Centro Médico Orzavén",),
}

# Maps each roster sheet of the reminder trial to its arm. Later sheets take precedence over earlier ones.
TRIAL_ARMS = {
    "ge1": "phone_call",
    "ge2": "sms_message",
    "ge3": "whatsapp_message",
    "gc": "control",
}

# Canonical column names for the trial's base sheet, mapped to the lowercased header aliases that the sites use.
TRIAL_HEADERS = {
    "agendado_por": ("age_por", "agendadopor"),
    "apellidos_paciente": ("apellido_paciente",),
    "telefono_movil": ("celular",),
    "telefono_fijo": ("telefono",),
    "telefono_otro": ("telefono recado",),
    "establecimiento_inscripcion": ("establecimientoinscripcion",),
    "establecimiento_origen": ("establecimietoorigen",),
    "codigo_establecimiento_origen": ("codigoestablecimietoorigen",),
    "atencion_establecido_en_tiempo_de_protocolo": (
        "atencionestablecidoentiempodeprotocolo",
    ),
    "codigo_prestacion": ("codigoprestacion", "codprestacion"),
    "destino_alta": ("destinoalta",),
    "estado_cita": ("estadocita",),
    "estado_episodio": ("estadoepisodio",),
    "etapa_ges": ("etapages",),
    "fecha_reserva": ("fecha reserva",),
    "fecha_cita": ("fechacita",),
    "fecha_nacimiento": ("fechadenac", "fechanac"),
    "fundamento_diagnostico": ("fundamentodiagnostico",),
    "hora_cita": ("horacita",),
    "hora_confirmacion": ("hora_confirma",),
    "le_ges": ("leges",),
    "motivo_cancelacion": ("motivoc", "motivocancelacion"),
    "motivo_no_atendido": ("motivona", "motivonoatendido"),
    "motivo_sobrecupo": ("motivos", "motivosobrecupo"),
    "numero_le": ("numerole",),
    "origen_cita": ("origen", "origencita"),
    "nombres_paciente": ("pacientenombres", "nombre_paciente"),
    "nombres_profesional": ("nombre_profesional", "profesionalnombres"),
    "problema_salud": ("problemasalud",),
    "referencia_segun_protocolo": ("referenciasegunprotocolo",),
    "rut_paciente": ("rut", "rutpaciente"),
    "rut_profesional": ("rut_profe", "rutprofesional"),
    "tipo_atencion": ("tipoatencion",),
    "tipo_profesional": ("tipoprofesional",),
    "usuario_confirmacion": ("usu_confirma", "usuario_confirma"),
}
