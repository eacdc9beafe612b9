"""Default vocabulary and thresholds for Italian public-administration data.

Operators take these as default arguments, so the same code runs with other vocabularies.
"""

from datetime import date, datetime, timezone
from typing import NamedTuple

# Catalogue IDs of the two sources used for the published indicators.
REGISTRY_SOURCE_ID = "ipa_entities"
CUBE_SOURCE_ID = "eurostat_egovernment"

# Allowed status values in the source catalogue.
SOURCE_STATUSES = (
    "active",
    "partially_available",
    "manual_only",
    "temporarily_unavailable",
    "not_implemented",
    "excluded",
)

# Analysis period, as-of dates for legislation and the registry, and the data collection cutoff.
FIRST_ANALYSIS_YEAR = 2022
LAST_ANALYSIS_YEAR = 2026
LAW_AS_OF = date(2025, 12, 31)
REGISTRY_AS_OF = date(2026, 2, 28)
COLLECTION_END = datetime(2026, 4, 1, tzinfo=timezone.utc)
INTERIM_RELEASE = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Data quality thresholds for metrics, columns and downloaded files.
MIN_OBSERVATIONS = 30
MIN_COVERAGE = 0.80
MAX_MISSING_SHARE = 0.20
MAX_RELATIVE_CHANGE = 0.02
MAX_FILE_AGE_DAYS = 7

# Strings treated as null in spreadsheets and CSV deliveries.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "nan")

# Mapping from normalised registry headers to standard column names.
REGISTRY_COLUMN_NAMES = {
    "codice_ipa": "authority_code",
    "denominazione_ente": "authority_name_original",
    "codice_fiscale_ente": "tax_code",
    "tipologia": "authority_type_original",
    "codice_categoria": "category_code",
    "codice_natura": "legal_nature_code",
    "codice_ateco": "ateco_code",
    "ente_in_liquidazione": "in_liquidation",
    "codice_miur": "miur_code",
    "codice_istat": "istat_authority_code",
    "acronimo": "acronym",
    "codice_comune_istat": "municipality_code",
    "codice_catastale_comune": "cadastral_code",
    "cap": "postal_code",
    "indirizzo": "address",
    "sito_istituzionale": "website",
    "data_aggiornamento": "source_updated_at",
}

# Keywords used to classify the territorial level, in order of precedence.
LEVEL_KEYWORDS = {
    "citta_metropolitana": ("città metropolitana", "citta metropolitana"),
    "comunale": ("comune", "municipal"),
    "provinciale": ("provincia",),
    "regionale": ("regione", "regionale"),
    "nazionale": ("ministero", "agenzia nazionale", "presidenza del consiglio"),
}
OTHER = "altro"
UNCLASSIFIED_LEVEL = "non_classificato"

# Labels in published tables.
COUNTRY_CODE = "IT"
COUNTRY_NAME = "Italia"
TOTAL_LABEL = "Totale"
UNKNOWN_TYPE_LABEL = "Tipologia non disponibile"
CALENDAR_DAYS = "calendario"


class RegistryMeasure(NamedTuple):
    """An aggregate measure over registry rows, with its published names."""

    code: str
    unit: str
    national_name: str
    regional_name: str
    method: str


# The three published registry measures.
AUTHORITY_COUNT = RegistryMeasure(
    "authority_count",
    "enti",
    "Numero di enti IPA",
    "Numero di enti IPA con sede nella regione",
    "Righe del registro, comprese quelle ripetute.",
)
WEBSITE_SHARE = RegistryMeasure(
    "website_available_share",
    "quota",
    "Quota di enti con sito istituzionale",
    "Quota di enti IPA con sito istituzionale",
    "Righe che indicano un sito, divise per tutte le righe; il sito non viene visitato.",
)
DIGITAL_ADDRESS_SHARE = RegistryMeasure(
    "digital_address_available_share",
    "quota",
    "Quota di enti con indirizzo digitale",
    "Quota di enti IPA con indirizzo digitale",
    "Righe che indicano una casella di posta, certificata o no, divise per tutte le righe.",
)
REGISTRY_MEASURES = (AUTHORITY_COUNT, WEBSITE_SHARE, DIGITAL_ADDRESS_SHARE)

# Default cube dimensions and preferred codes for international comparisons.
CUBE_DIMENSIONS = ("indic_is", "ind_type", "unit", "geo", "time")
EUROPEAN_UNION = "EU27_2020"
EUROPEAN_AGGREGATE_PREFIXES = ("EU", "EA")
COMPARED_GEOGRAPHIES = ("IT", EUROPEAN_UNION, "DE", "FR", "ES")
HEADLINE_INDICATOR = "I_IGOVANYS"
TOTAL_BREAKDOWNS = ("IND_TOTAL", "TOTAL")
PERCENT_UNIT_PREFIX = "PC"


class ScreeningRule(NamedTuple):
    """A regex rule that flags a provision for review.

    `pattern` is a lowercase Java regex that must match whole words. `hints` is a prefilter: every
    match contains a hint, so text with none skips the regex. Empty `hints` disables the prefilter.
    """

    pattern: str
    hints: tuple[str, ...] = ()


# Screening rules keyed by flag name. The deadline pattern captures the number of days.
SCREENING_RULES = {
    "mandatory_action": ScreeningRule(
        r"è tenut[oa] a|deve presentare|sono tenuti a", ("tenut", "deve presentare")
    ),
    "deadline": ScreeningRule(
        r"entro\s+(?:il termine di\s+)?(\d+)\s+giorn[oi]", ("giorn",)
    ),
    "authorization": ScreeningRule(r"previa\s+autorizzazione", ("autorizzazione",)),
    "communication": ScreeningRule(r"previa\s+comunicazione", ("comunicazione",)),
    "attachment": ScreeningRule(r"allega(?:re|to|ta|ti|te)?", ("allega",)),
    "frequency": ScreeningRule(
        r"con cadenza|annualmente|semestralmente|trimestralmente",
        ("cadenza", "almente"),
    ),
    "renewal": ScreeningRule(r"rinnovo", ("rinnovo",)),
    "silence_assent": ScreeningRule(r"silenzio[- ]assenso", ("silenzio",)),
    "sanction": ScreeningRule(r"sanzione|decadenza", ("sanzione", "decadenza")),
}

# Act types that can appear in a citation.
ACT_TYPES = (
    "legge",
    "legge regionale",
    "decreto legislativo",
    "decreto-legge",
    "decreto ministeriale",
    "regolamento",
)
