"""Input table schemas and required columns for published datasets."""

REGISTRY_MAIL_SLOTS = tuple((f"mail{slot}", f"tipo_mail{slot}") for slot in range(1, 6))

# Fields of the public authority registry, in spreadsheet column order.
REGISTRY_FIELDS = (
    "codice_ipa",
    "denominazione_ente",
    "codice_fiscale_ente",
    "tipologia",
    "codice_categoria",
    "codice_natura",
    "codice_ateco",
    "ente_in_liquidazione",
    "codice_miur",
    "codice_istat",
    "acronimo",
    "codice_comune_istat",
    "codice_catastale_comune",
    "cap",
    "indirizzo",
    *(field for slot in REGISTRY_MAIL_SLOTS for field in slot),
    "sito_istituzionale",
    "data_aggiornamento",
)

# Registry fields required to build an authority record.
REQUIRED_REGISTRY_FIELDS = (
    "codice_ipa",
    "denominazione_ente",
    "tipologia",
    "codice_comune_istat",
    "sito_istituzionale",
)

# Fields of an ingested legal act.
ACT_FIELDS = (
    "act_id",
    "source_id",
    "act_type",
    "act_number",
    "act_year",
    "title",
    "issuing_authority",
    "publication_date",
    "effective_date",
    "repeal_date",
    "status",
    "territorial_scope",
    "official_identifier",
    "source_url",
    "retrieved_at",
    "content_hash",
)

# Fields of an ingested provision.
PROVISION_FIELDS = (
    "provision_id",
    "act_id",
    "article",
    "paragraph",
    "letter",
    "heading",
    "provision_text",
    "valid_from",
    "valid_to",
    "source_url",
    "retrieved_at",
)

# Composite key for a location in an act. An amended location has one provision per version.
PROVISION_LOCATION_COLUMNS = ("act_id", "article", "paragraph", "letter")

# Fields of an ingested procedure.
PROCEDURE_FIELDS = (
    "procedure_id",
    "procedure_name_original",
    "procedure_type",
    "life_event",
    "economic_sector",
    "competent_authority",
    "authority_code",
    "territorial_level",
    "territorial_code",
    "legal_basis",
    "submission_channel",
    "statutory_deadline_days",
    "deadline_day_type",
    "silence_assent",
    "fee_eur",
    "digital_submission",
    "end_to_end_digital",
    "physical_presence_required",
    "source_id",
    "source_url",
    "retrieved_at",
)

# Columns of the source inventory, all required.
INVENTORY_COLUMNS = (
    "source_id",
    "source_name",
    "institution",
    "source_category",
    "geographical_coverage",
    "time_coverage_start",
    "time_coverage_end",
    "update_frequency",
    "access_method",
    "file_format",
    "official_url",
    "automated_download",
    "authentication_required",
    "license",
    "last_successful_update",
    "status",
    "coverage_notes",
    "limitations",
)

CATALOGUE_FIELDS = tuple(
    name for name in INVENTORY_COLUMNS if name != "last_successful_update"
)

# Columns of the authorities table, in output order.
AUTHORITY_COLUMNS = (
    "authority_id",
    "authority_code",
    "authority_name_original",
    "authority_name_standardized",
    "authority_type",
    "authority_type_original",
    "category_code",
    "legal_nature_code",
    "tax_code",
    "ateco_code",
    "in_liquidation",
    "istat_authority_code",
    "acronym",
    "territorial_level",
    "region_code",
    "province_code",
    "municipality_code",
    "cadastral_code",
    "postal_code",
    "address",
    "website",
    "digital_address",
    "source_updated_at",
    "source_id",
    "source_url",
    "retrieved_at",
)

# Required columns of the authorities table.
REQUIRED_AUTHORITY_COLUMNS = (
    "authority_id",
    "authority_code",
    "authority_name_original",
    "authority_name_standardized",
    "authority_type",
    "territorial_level",
    "region_code",
    "province_code",
    "municipality_code",
    "website",
    "digital_address",
    "source_id",
    "source_url",
    "retrieved_at",
)

# Required columns of the indicator table.
REQUIRED_INDICATOR_COLUMNS = (
    "indicator_id",
    "indicator_name",
    "dimension",
    "territorial_level",
    "territorial_code",
    "territorial_name",
    "reference_period",
    "value",
    "unit",
    "observation_count",
    "source_id",
    "source_url",
    "methodology",
)

INDICATOR_COLUMNS = (
    *REQUIRED_INDICATOR_COLUMNS,
    "indicator_code",
    "breakdown_name",
    "breakdown_value",
    "breakdown_code",
    "unit_code",
    "status",
)

# Required columns of the territorial comparisons table.
REQUIRED_COMPARISON_COLUMNS = (
    "indicator_name",
    "territorial_level",
    "territorial_code",
    "territorial_name",
    "reference_period",
    "value",
    "unit",
    "observation_count",
    "coverage_rate",
    "source_count",
    "quality_flag",
)


def text_schema(*columns: str, **type_overrides: str) -> str:
    """Build a DDL schema where each column is a string unless set in `type_overrides`."""
    return ", ".join(
        f"`{name}` {type_overrides.get(name, 'string')}" for name in columns
    )


INPUT_SCHEMAS = {
    "registry_entries": text_schema(
        "entry_id", *REGISTRY_FIELDS, "retrieved_at", entry_id="bigint"
    ),
    "registry_updates": text_schema(
        "update_id", *REGISTRY_FIELDS, "retrieved_at", update_id="bigint"
    ),
    "cube_documents": (
        "document_id bigint, dataset_code string, retrieved_at string, payload string"
    ),
    "landed_files": "path string, source_id string, modified_at timestamp, content binary",
    "download_manifests": (
        "manifest_id bigint, source_id string, path string, written_at timestamp, body string"
    ),
    "legal_acts": text_schema(*ACT_FIELDS),
    "legal_provisions": text_schema(*PROVISION_FIELDS),
    "provision_reviews": (
        "review_id bigint, provision_id string, reviewed_at timestamp, imposes_obligation boolean"
    ),
    "administrative_procedures": text_schema(*PROCEDURE_FIELDS),
    "annotated_provisions": (
        "sample_id bigint, provision_text string, "
        "noted_duties array<struct<subject_type: string, obligation_type: string>>"
    ),
    "procedure_wordings": text_schema(
        *("wording_id", "procedure_name_original", "procedure_type", "life_event"),
        *("economic_sector", "authority_code", "territorial_code", "filed_under"),
        wording_id="bigint",
    ),
    "source_catalogue": text_schema(
        *CATALOGUE_FIELDS,
        automated_download="boolean",
        authentication_required="boolean",
    ),
    "region_codes": "region_code string, region_name string",
    "province_codes": "province_code string, province_name string, region_code string",
}
