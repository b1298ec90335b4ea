"""Site profiles. All hospital-specific behaviour is configured here, so adding a site requires no new logic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from emptychair.vocabulary import AGE_BANDS, ATTENDED, MISSED

# Shared appointment schema. Each site uses the subset of columns mapped by its layouts.
APPOINTMENT_TYPES = {
    "patient_id": "string",
    "birth_date": "date",
    "sex": "string",
    "district": "string",
    "insurance": "string",
    "specialty": "string",
    "visit_type": "string",
    "professional_type": "string",
    "service_code": "string",
    "appt_date": "date",
    "appt_sec": "int",
    "status": "string",
    "booked_at": "timestamp_ntz",
    "confirmed_at": "string",
}

# Inclusive range of hours for regular appointments.
OPENING_HOURS = (8, 17)


@dataclass(frozen=True)
class Layout:
    """Mapping from appointment columns to their source headers for one workbook format.

    Loaded extracts use the lowercased header as the column name, unless overridden in ``loaded_as``.
    """

    name: str
    headers: Mapping[str, str]
    loaded_as: Mapping[str, str] = field(default_factory=dict)

    def extract_column(self, column: str) -> str:
        header = self.headers[column]
        return self.loaded_as.get(header, header.lower())


@dataclass(frozen=True)
class Site:
    """Configuration for a site's source format, cohort filters and categorical features.

    Attributes:
        layouts: Supported workbook layouts; the first is the default.
        categories: Categorical features, in feature vector order.
        all_sheets: Whether to read appointments from every sheet of a workbook or only the first.
        room_separator: Delimiter between the specialty and the room, if the site appends one.
        date_formats: Fallback datetime patterns for parsing date strings, tried after ``yyyy-MM-dd``.
        strict_dates: Whether an unparseable date or time fails the job instead of dropping the row.
        ages, lead_weeks, hours: Inclusive ranges for the modelling cohort. ``ages=None`` disables the age filter.
    """

    name: str
    layouts: tuple[Layout, ...]
    categories: tuple[str, ...]
    all_sheets: bool = False
    room_separator: str | None = None
    date_formats: tuple[str, ...] = ()
    strict_dates: bool = False
    attended: str = ATTENDED
    missed: str = MISSED
    age_bands: tuple[tuple[str, float, float], ...] = AGE_BANDS
    ages: tuple[float, float] | None = None
    lead_weeks: tuple[int, int] = (0, 10)
    hours: tuple[int, int] = OPENING_HOURS

    @property
    def columns(self) -> list[str]:
        return [
            column for column in APPOINTMENT_TYPES if column in self.layouts[0].headers
        ]

    @property
    def schema(self) -> str:
        """The DDL schema of the site's consolidated table."""
        return ", ".join(
            [
                "row_id bigint",
                *[f"{column} {APPOINTMENT_TYPES[column]}" for column in self.columns],
            ]
        )

    @property
    def extracts_table(self) -> str:
        return f"{self.name}_extracts"

    @property
    def declared_levels(self) -> dict[str, list[str]]:
        """Category levels that are one-hot encoded even if absent from the data."""
        return {"age_band": [name for name, _, _ in self.age_bands]}


# The required headers of each site's workbooks.
REGIONAL_LAYOUT = Layout(
    "regional",
    {
        "patient_id": "RUT",
        "birth_date": "FECHANAC",
        "sex": "SEXO",
        "district": "COMUNA",
        "specialty": "ESPECIALIDAD",
        "visit_type": "TIPO_ATENCION",
        "professional_type": "TIPO_PROFESIONAL",
        "appt_date": "FECHA_CITA",
        "appt_sec": "HORA_CITA",
        "booked_at": "FECHA_RESERVA",
        "confirmed_at": "FECHA_HORA_CONFIRMACION_CITA",
    },
)
REFERRAL_LAYOUT = Layout(
    "referral",
    {
        "patient_id": "Rut",
        "birth_date": "FechadeNac",
        "sex": "Sexo",
        "district": "Comuna",
        "insurance": "Prevision",
        "specialty": "Especialidad",
        "visit_type": "TipoAtencion",
        "professional_type": "TipoProfesional",
        "service_code": "CodigoPrestacion",
        "appt_date": "FechaCita",
        "status": "EstadoCita",
        "appt_sec": "HoraCita",
    },
)
OLD_PEDIATRIC_LAYOUT = Layout(
    "old",
    {
        **REFERRAL_LAYOUT.headers,
        "patient_id": "PAID",
        "birth_date": "FechaNac",
        "service_code": "CodPrestacion",
    },
)
NEW_PEDIATRIC_LAYOUT = Layout(
    "new",
    {
        **REFERRAL_LAYOUT.headers,
        "patient_id": "PAID",
        "insurance": "Plan",
        "visit_type": "TipoAtencionSobreescrita",
    },
    loaded_as={"Plan": "plan_salud"},
)

_TEMPORAL_CATEGORIES = ("age_band", "month_name", "day_name", "appt_hour")

REGIONAL = Site(
    "regional",
    layouts=(REGIONAL_LAYOUT,),
    categories=(
        "sex",
        "district",
        "specialty",
        "visit_type",
        "professional_type",
        *_TEMPORAL_CATEGORIES,
        "lead_weeks",
    ),
    all_sheets=True,
    room_separator=" - ",
)
REFERRAL = Site(
    "referral",
    layouts=(REFERRAL_LAYOUT,),
    categories=(
        "sex",
        "district",
        "insurance",
        "specialty",
        "visit_type",
        "professional_type",
        *_TEMPORAL_CATEGORIES,
    ),
)
PEDIATRIC = Site(
    "pediatric",
    layouts=(OLD_PEDIATRIC_LAYOUT, NEW_PEDIATRIC_LAYOUT),
    categories=(
        "sex",
        "district",
        "insurance",
        "specialty",
        "visit_type",
        "service_class",
        "staff_class",
        *_TEMPORAL_CATEGORIES,
        "lead_weeks",
    ),
    age_bands=AGE_BANDS[:4],
    ages=(0, 15),
)

SITES = (REGIONAL, REFERRAL, PEDIATRIC)
