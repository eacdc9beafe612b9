"""Map each job to the reference SQL query that its output must match."""

from civiclake.plans import (
    cubes_sql,
    imports_sql,
    indicators_sql,
    legal_sql,
    procedures_sql,
    provenance_sql,
    quality_sql,
    refresh_sql,
    registry_changes_sql,
    registry_sql,
    territories_sql,
)
from civiclake.streaming import jobs_sql as streams_sql

STATEMENTS = {
    "full_refresh": refresh_sql.PUBLISHED_ROW_COUNTS,
    "scan_manifests": provenance_sql.PARSED_MANIFESTS,
    "build_source_inventory": provenance_sql.SOURCE_INVENTORY,
    "source_summary": provenance_sql.SOURCE_COUNTS,
    "pending_legal_sources": provenance_sql.MANUAL_LEGAL_SOURCES,
    "invalid_source_statuses": provenance_sql.INVALID_STATUSES,
    "land_raw_files": provenance_sql.DELIVERY_VERDICTS,
    "file_freshness": provenance_sql.FILE_FRESHNESS,
    "landing_inventory": provenance_sql.LANDING_INVENTORY,
    "verify_landed_files": provenance_sql.FILE_AUDIT,
    "download_change_history": provenance_sql.DOWNLOAD_HISTORY,
    "import_act_files": imports_sql.IMPORTED_ACTS,
    "file_manifest": imports_sql.FILE_FINGERPRINTS,
    "update_file_manifest": imports_sql.FIRST_FILE_MANIFEST,
    "procedure_release_deliveries": imports_sql.RELEASE_DELIVERIES,
    "clean_registry": registry_sql.AUTHORITIES,
    "standardize_names": registry_sql.STANDARD_NAMES,
    "standardize_codes": registry_sql.STANDARD_CODES,
    "classify_level": registry_sql.TERRITORIAL_LEVELS,
    "pick_contact": registry_sql.DIGITAL_ADDRESSES,
    "stable_authority_ids": registry_sql.AUTHORITY_IDS,
    "mark_duplicate_authorities": registry_sql.DUPLICATE_FLAGS,
    "authority_clusters": registry_sql.CLUSTERS,
    "similar_authority_names": registry_sql.SIMILAR_NAMES,
    "missingness_profile": registry_sql.MISSING_SHARES,
    "top_authority_types": registry_sql.MOST_FREQUENT_TYPES,
    "top_level_type_groups": registry_sql.LARGEST_GROUPS,
    "export_round_trip": registry_sql.EXPORTED_FIELDS,
    "upsert_registry": registry_changes_sql.CURRENT_RECORDS,
    "registry_history": registry_changes_sql.VERSION_HISTORY,
    "registry_as_of": registry_changes_sql.STATE_AT_END_OF_FEBRUARY,
    "registry_field_changes": registry_changes_sql.FIELD_CHANGES,
    "refresh_variation": registry_changes_sql.REGIONAL_VARIATION,
    "regional_comparisons": territories_sql.REGIONAL_COMPARISONS,
    "regional_coverage": territories_sql.REGIONAL_COVERAGE,
    "regional_address_ranking": territories_sql.ADDRESS_RANKING,
    "comparisons_by_province_map": territories_sql.PROVINCE_LOOKUP_COMPARISONS,
    "territorial_rollup": territories_sql.TERRITORIAL_ROLLUP,
    "cube_catalog": cubes_sql.CATALOG,
    "cube_categories": cubes_sql.CODE_LISTS,
    "cube_grid": cubes_sql.FULL_GRID,
    "clean_cube_observations": cubes_sql.OBSERVATIONS,
    "slice_cube": cubes_sql.COMPARED_OBSERVATIONS,
    "cube_indicators": cubes_sql.CUBE_INDICATORS,
    "select_series": cubes_sql.COMPARABLE_SERIES,
    "series_pivot": cubes_sql.YEARS_BY_TERRITORY,
    "gap_to_european_value": cubes_sql.GAPS_TO_EUROPE,
    "series_trend": cubes_sql.LINEAR_TRENDS,
    "cube_revisions": cubes_sql.REVISIONS,
    "cube_definition_changes": cubes_sql.DEFINITION_CHANGES,
    "upsert_cube_releases": cubes_sql.MERGED_CELLS,
    "registry_indicators": indicators_sql.REGISTRY_INDICATORS,
    "build_indicators": indicators_sql.ALL_INDICATORS,
    "indicator_preview": indicators_sql.FIRST_INDICATORS,
    "screen_legal_provisions": legal_sql.FLAGGED_PROVISIONS,
    "flag_totals": legal_sql.FLAG_TOTALS,
    "flag_precision": legal_sql.FLAG_PRECISION,
    "act_screening_profile": legal_sql.FLAGS_BY_ACT,
    "extract_deadlines": legal_sql.DEADLINES,
    "parse_act_dates": legal_sql.ACT_DATES,
    "legal_stock_by_year": legal_sql.ACT_COUNTS_BY_YEAR,
    "amendment_frequency": legal_sql.AMENDMENTS,
    "provisions_in_force": legal_sql.VERSIONS_IN_FORCE,
    "act_citations": legal_sql.ACT_CITATIONS,
    "act_reference_depth": legal_sql.CITATION_DEPTHS,
    "parse_procedure_numbers": procedures_sql.FEES_AND_DEADLINES,
    "clean_procedures": procedures_sql.CLEAN_PROCEDURES,
    "link_procedures_to_authorities": procedures_sql.AUTHORITY_LINKS,
    "procedure_digital_share": procedures_sql.DIGITAL_SHARES,
    "procedure_territorial_variation": procedures_sql.REGIONAL_MEDIANS,
    "life_event_burden": procedures_sql.BURDEN_BY_LIFE_EVENT,
    "procedure_legal_basis": legal_sql.LEGAL_BASES,
    "procedure_rule_changes": legal_sql.RULE_CHANGES,
    "failing_checks": quality_sql.FAILING_CHECKS,
    "raw_input_checks": quality_sql.RAW_CHECKS,
    "orphan_references": quality_sql.ORPHAN_COUNTS,
    "dataset_row_counts": quality_sql.INPUT_ROW_COUNTS,
    "stream_clean_registry": streams_sql.CLEAN_UPDATES,
    "stream_current_authorities": streams_sql.CURRENT_AUTHORITIES,
    "stream_regional_activity": streams_sql.WEEKLY_ACTIVITY,
    "stream_quality_monitor": streams_sql.NIGHTLY_QUALITY,
    "stream_review_queue": streams_sql.REVIEW_QUEUE,
    "stream_source_updates": streams_sql.SOURCE_UPDATES,
    "stream_cube_ingest": streams_sql.PUBLISHED_CUBES,
}
