"""Jobs that ingest delivered workbooks, CSV, Parquet and JSON files into tables.

Jobs read from `landing_dir`. If it is not set, they first restore the files they need from the
`landed_files` archive table to a scratch directory.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.functions.expressions import first_true
from civiclake.operators import quality
from civiclake.operators.common.ranking import sort_nulls_last
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.operators.provenance import get_latest_manifests, is_fresh
from civiclake.operators.registry.cleaning import standardize_registry
from civiclake.session import run_concurrently
from civiclake.sources import landing, ledger, workbooks
from civiclake.sources.deliveries import TABULAR_EXTENSIONS, DecodeResult, Deliveries
from civiclake.sources.files import Folder, has_extension, unpack_files
from civiclake.sources.lake import WORKBOOK_AUTHORITIES, Dataset, Lake, quarantine
from civiclake.sources.landing import LandingZone, find_deliveries
from civiclake.sources.manifests import parse_manifests
from civiclake.sources.releases import Releases
from civiclake.sources.tables import empty_table, load_input, load_optional_input
from civiclake.storage import checkpoint, new_scratch_path

# Maps each target dataset to the file extensions it ingests.
DELIVERED_DATASETS = {
    "authorities": ("xlsx",),
    "administrative_procedures": TABULAR_EXTENSIONS,
    "legal_acts": ("json",),
}

PROCEDURE_DELIVERY_RULES = (
    quality.HasColumns(schemas.PROCEDURE_FIELDS),
    quality.UniqueKey(["procedure_id"]),
    quality.InRange("statutory_deadline_days", minimum=0),
    quality.MaxNullShare("authority_code", severity="error"),
    quality.MaxNullShare("fee_eur"),
)
DELIVERY_REPORT = Dataset(
    "procedure_delivery_report",
    "quality",
    ("csv",),
    order=("severity", "path", "check_name"),
)
LANDING_MANIFEST = Dataset("landing_manifest", "manifests")
LANDING_MANIFEST_SCHEMA = "path string, sha256 string, content_length bigint, modified_at timestamp, verdict string"
RELEASE_ORDER = ("territorial_code", "procedure_type")


class ProcedureCatalogue:
    """Publishes and reads versioned releases of the delivered procedure records."""

    def __init__(self, lake: Lake, sort_by: Sequence[str] = RELEASE_ORDER):
        self.releases = Releases(
            lake.spark, lake.folder("releases", "procedures"), "procedures"
        )
        self.sort_by = sort_by

    def publish(self, files: Deliveries, as_of: datetime) -> int:
        """Publish the records in `files` as a release and return its number.

        Rows are ordered by `sort_by`, with ties broken by path and then position in the file.
        """

        def build_sorted_records() -> DataFrame:
            records = _decode_procedures(files).records
            sorted_records = sort_nulls_last(
                records, [*self.sort_by, "path"], ties=["place"]
            )
            return sorted_records.select("path", *schemas.PROCEDURE_FIELDS)

        manifest = files.fingerprints().select(
            *("path", "content_length", "modified_at", "sha256"),
            F.lit(as_of).alias("as_of"),
            is_fresh(as_of).alias("is_fresh"),
        )
        settings = [as_of.timestamp(), *self.sort_by]
        return self.releases.publish(
            checkpoint(manifest), settings, build_sorted_records
        )

    def publish_in_turn(
        self, files: Deliveries, interim: datetime, as_of: datetime
    ) -> set[int]:
        """Publish files modified before `interim`, then all files; return the release numbers."""
        interim_number = self.publish(
            files.where(F.col("modified_at") < interim), interim
        )
        return {interim_number, self.publish(files, as_of)}

    def deliveries(self, number: int) -> DataFrame:
        """Return a release's source file manifest as recorded at publication time."""
        return self.releases.deliveries(number).select(
            F.lit(number).alias("release_number"), "*"
        )

    def read(self, number: int) -> DataFrame:
        """Read a release in every `file_format`, adding each source file's `is_fresh` flag."""
        format_dfs = (
            self.releases.read(number, file_format).withColumn(
                "file_format", F.lit(file_format)
            )
            for file_format in self.releases.formats
        )
        freshness = self.releases.deliveries(number).select("path", "is_fresh")
        records = adaptive_lookup(
            reduce(DataFrame.union, format_dfs), freshness, ["path"], ["position"]
        )
        return records.withColumn("release_number", F.lit(number))


def _load_workbook_layouts(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir is not None:
        deliveries = find_deliveries(
            spark, data_dir, landing_dir, has_extension("xlsx")
        )
        return workbooks.inspect_workbook_layouts(
            workbooks.read_sheet_rows(deliveries.folder, deliveries.entries)
        )
    archive = load_input(spark, data_dir, "landed_files").where(has_extension("xlsx"))
    files = archive.withColumn("name", F.col("path"))
    return workbooks.inspect_workbook_layouts(workbooks.unpack_workbooks(files))


def _read_workbooks(files: Deliveries) -> DecodeResult:
    """Return registry rows from valid workbooks and rejection reasons for the rest.

    Each workbook is opened only once.
    """
    sheet_rows = checkpoint(workbooks.read_sheet_rows(files.folder, files.entries))
    layouts = workbooks.inspect_workbook_layouts(sheet_rows)
    rejected_files = layouts.where("verdict != 'ok'").select(
        "path", F.col("verdict").alias("reason"), "missing_required", "damage"
    )
    return DecodeResult(
        workbooks.extract_workbook_records(sheet_rows, layouts), rejected_files
    )


def _to_authorities(records: DataFrame, provenance: DataFrame) -> DataFrame:
    authorities = standardize_registry(
        adaptive_lookup(records, provenance, ["path"], ["sheet_row"])
    )
    return authorities.select("path", "sheet_row", *schemas.AUTHORITY_COLUMNS)


def _decode_procedures(files: Deliveries) -> DecodeResult:
    return files.tabular_records(schemas.PROCEDURE_FIELDS, "procedure_id")


def _decode_acts(files: Deliveries) -> DecodeResult:
    return files.json_records(schemas.ACT_FIELDS)


def get_synced_import(lake: Lake, dataset_name: str) -> ledger.IncrementalImport:
    """Return the incremental import for one of the `DELIVERED_DATASETS`.

    It holds the string-typed records maintained by `sync_landing_folder`.
    """
    decoders = {
        "authorities": _read_workbooks,
        "administrative_procedures": _decode_procedures,
        "legal_acts": _decode_acts,
    }
    root = lake.folder("clean", "synced", dataset_name)
    return ledger.IncrementalImport(lake.spark, root, decoders[dataset_name])


def _find_unsupported_files(files: DataFrame) -> DataFrame:
    supported = (
        extension
        for extensions in DELIVERED_DATASETS.values()
        for extension in extensions
    )
    return files.where(~has_extension(*supported)).select(
        "path", F.lit("unsupported_extension")
    )


def _publish_import(
    lake: Lake, name: str, records: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    dataset = Dataset(f"imported_{name}s", "clean")
    return lake.publish_all(
        {dataset: records, quarantine(f"{name}_files"): rejected_files}
    )[dataset]


def normalize_headers(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Map each delivered workbook's headers to their normalized and standard column names."""
    return workbooks.build_header_mapping(
        _load_workbook_layouts(spark, data_dir, landing_dir)
    )


def workbook_schema_check(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Check each delivered workbook for corruption, missing columns and schema drift."""
    return _load_workbook_layouts(spark, data_dir, landing_dir).select(
        "path", "verdict", "row_count", "missing_required", "unknown_columns"
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read all valid registry workbooks into one DataFrame, with cell values as strings."""
    files = find_deliveries(spark, data_dir, landing_dir, has_extension("xlsx"))
    return _read_workbooks(files).records


def _load_archived_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each path's provenance from the archive, download manifests and source catalogue."""
    source_urls = load_optional_input(spark, data_dir, "source_catalogue").select(
        "source_id", F.col("official_url").alias("source_url")
    )
    sidecars = parse_manifests(
        load_optional_input(spark, data_dir, "download_manifests")
    )
    manifests = get_latest_manifests(sidecars, "source_id", "retrieved_at")
    # Prefer the source ID recorded in the archive and fall back to the manifest's.
    archived_sources = load_optional_input(
        spark, data_dir, "landed_files", spread=False
    ).select("path", F.col("source_id").alias("archived_under"))
    return (
        archived_sources.join(manifests, "path", "full")
        .withColumn("source_id", F.coalesce("archived_under", "source_id"))
        .join(source_urls, "source_id", "left")
        .select("path", *landing.PROVENANCE)
    )


def ingest_registry_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Publish registry workbooks as authority records with source and manifest metadata.

    With `landing_dir`, a valid sidecar file takes precedence over provenance from the tables.
    Unreadable, empty and incomplete workbooks are quarantined with a rejection reason.
    """
    provenance = _load_archived_provenance(spark, data_dir)
    if landing_dir is None:
        files = find_deliveries(spark, data_dir, None, has_extension("xlsx"))
    else:
        zone = LandingZone(Folder(spark, landing_dir))
        files = zone.deliveries.where(has_extension("xlsx"))
        sidecar_provenance = (
            zone.provenance().where("sidecar_state = 'ok'").drop("sidecar_state")
        )
        provenance = sidecar_provenance.unionByName(
            provenance.join(sidecar_provenance, "path", "left_anti")
        )
    records, rejected_files = _read_workbooks(files)
    outputs = {
        WORKBOOK_AUTHORITIES: _to_authorities(records, checkpoint(provenance)),
        quarantine("workbooks"): rejected_files,
    }
    return Lake(spark, output_dir).publish_all(outputs)[WORKBOOK_AUTHORITIES]


def import_procedure_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load procedures from delivered CSV and Parquet files into one table of string columns.

    Rejected files and files whose extension no import supports are quarantined with a reason.
    """
    if landing_dir is None:
        files = find_deliveries(
            spark, data_dir, None, has_extension(*TABULAR_EXTENSIONS)
        )
        file_listing = load_input(spark, data_dir, "landed_files", spread=False)
    else:
        files = Deliveries.of(Folder(spark, landing_dir))
        file_listing = files.entries
    decoded = _decode_procedures(files)
    rejected_files = decoded.refused.union(_find_unsupported_files(file_listing))
    return _publish_import(
        Lake(spark, output_dir), "procedure", decoded.table(), rejected_files
    )


def import_act_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load acts from JSON arrays into one table of string columns and quarantine invalid files."""
    decoded = _decode_acts(
        find_deliveries(spark, data_dir, landing_dir, has_extension("json"))
    )
    return _publish_import(
        Lake(spark, output_dir), "act", decoded.table(), decoded.refused
    )


def file_manifest(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the checksum, size and validation status of each delivered file."""
    files = find_deliveries(spark, data_dir, landing_dir, F.lit(True)).inspect()
    return files.select("path", "sha256", "content_length", "verdict")


def update_file_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    rehash: bool = False,
) -> DataFrame:
    """Incrementally update the stored landing manifest and return each file's change status.

    Only files whose size or modification time changed since the last run are hashed, unless
    `rehash` is set. Only files with new content are validated.
    """
    lake = Lake(spark, output_dir)
    files = find_deliveries(spark, data_dir, landing_dir, F.lit(True))
    previous_manifest = lake.find(LANDING_MANIFEST, LANDING_MANIFEST_SCHEMA)
    previous_manifest = (
        empty_table(spark, LANDING_MANIFEST_SCHEMA)
        if previous_manifest is None
        else previous_manifest
    )
    changes = ledger.find_changes(files, previous_manifest, rehash)
    cached_verdict = F.when(
        F.col("change").isin(*ledger.SAME_CONTENT_STATUSES), F.col("earlier.verdict")
    )
    report = checkpoint(
        changes.join(
            ledger.filter_changed_files(files, changes).verdicts(), "path", "left"
        )
        .withColumn("verdict", F.coalesce("verdict", cached_verdict))
        .select(*previous_manifest.columns, "change")
    )
    lake.publish(LANDING_MANIFEST, report.where("change != 'removed'").drop("change"))
    return report.drop("modified_at")


def sync_landing_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    rehash: bool = False,
) -> DataFrame:
    """Import files added or changed since the last run and remove the records of deleted files.

    Use `get_synced_import` to read the records. Returns each file's change status and row count,
    or the reason it produced no rows. Each dataset is committed independently.
    """
    lake = Lake(spark, output_dir)
    if landing_dir is None:
        files = find_deliveries(spark, data_dir, None, F.lit(True))
    else:
        files = LandingZone(Folder(spark, landing_dir)).deliveries

    def sync_dataset(name: str) -> DataFrame:
        dataset_files = files.where(has_extension(*DELIVERED_DATASETS[name]))
        return (
            get_synced_import(lake, name)
            .sync(dataset_files, rehash)
            .withColumn("dataset_name", F.lit(name))
        )

    reports = run_concurrently(
        spark, [partial(sync_dataset, name) for name in DELIVERED_DATASETS]
    )
    unsupported_files = (
        _find_unsupported_files(files.entries)
        .toDF("path", "reason")
        .withColumn("row_count", F.lit(0))
    )
    return reduce(DataFrame.union, reports).unionByName(
        unsupported_files, allowMissingColumns=True
    )


def check_procedure_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    rules: Sequence[quality.Rule] = PROCEDURE_DELIVERY_RULES,
) -> DataFrame:
    """Run data quality checks on each procedure file separately and report missing columns.

    A file that yields no records fails `has_records` and skips the remaining checks. Failed checks
    do not stop the job, and source files are never modified.
    """
    files = find_deliveries(
        spark, data_dir, landing_dir, has_extension(*TABULAR_EXTENSIONS)
    )
    records = _decode_procedures(files).records
    report = checkpoint(
        quality.check_each_file(files.entries.select("path"), records, rules)
    )
    Lake(spark, output_dir).publish(DELIVERY_REPORT, report)
    return report


def _build_landing_zone(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> LandingZone:
    if landing_dir is not None:
        return LandingZone(Folder(spark, landing_dir))
    archive = load_input(spark, data_dir, "landed_files")
    manifests = load_optional_input(spark, data_dir, "download_manifests", spread=False)
    files = landing.with_sidecar_files(archive, manifests)
    return LandingZone(
        Folder(spark, unpack_files(files, new_scratch_path(spark, "landing"))), archive
    )


def ingest_landing_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest a mixed-format landing directory into the clean layer and report on every file.

    Workbooks are loaded as authorities, CSV and Parquet files as procedures, and JSON files as
    acts. Each row keeps its own provenance and gains its file's path and sidecar metadata. Rejected
    files, unsupported files and orphaned sidecars are recorded in quarantine. Returns each file's
    row count and sidecar metadata.
    """
    lake = Lake(spark, output_dir)
    zone = _build_landing_zone(spark, data_dir, landing_dir)
    provenance = checkpoint(zone.provenance())
    sidecar_provenance = provenance.select(
        "path", *(F.col(name).alias(f"sidecar_{name}") for name in landing.PROVENANCE)
    )

    def read_authorities(files: Deliveries) -> DecodeResult:
        records, rejected_files = _read_workbooks(files)
        return DecodeResult(
            _to_authorities(records, provenance),
            rejected_files.select("path", "reason"),
        )

    readers = {
        "authorities": read_authorities,
        "administrative_procedures": _decode_procedures,
        "legal_acts": _decode_acts,
    }

    def ingest_dataset(name: str) -> tuple[DataFrame, DataFrame]:
        decoded = readers[name](
            zone.deliveries.where(has_extension(*DELIVERED_DATASETS[name]))
        )
        # One file may hold most of the rows, so a plain shuffle join on path could be skewed.
        enriched = adaptive_lookup(
            decoded.table(), sidecar_provenance, ["path"], decoded.table().columns[:3]
        )
        return (
            lake.publish(Dataset(name, "clean/landed"), enriched).select("path"),
            decoded.refused,
        )

    results = run_concurrently(
        spark, [partial(ingest_dataset, name) for name in DELIVERED_DATASETS]
    )
    published_rows, rejected_files = (
        reduce(DataFrame.union, dfs) for dfs in zip(*results)
    )
    dataset_name = first_true(
        {
            name: has_extension(*extensions)
            for name, extensions in DELIVERED_DATASETS.items()
        }
    )
    lake.publish_all(
        {
            quarantine("landing_files"): rejected_files.union(
                _find_unsupported_files(provenance)
            ),
            quarantine("orphaned_sidecars"): zone.orphaned_sidecars(),
        }
    )
    return provenance.join(
        published_rows.groupBy("path").count(), "path", "left"
    ).select(
        "path",
        dataset_name.alias("dataset_name"),
        F.zeroifnull("count").alias("row_count"),
        "sidecar_state",
        *landing.PROVENANCE,
    )


def publish_procedure_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interim: datetime = presets.INTERIM_RELEASE,
    as_of: datetime = presets.COLLECTION_END,
    sort_by: tuple[str, ...] = RELEASE_ORDER,
) -> DataFrame:
    """Publish an interim and a full release of the delivered procedures, and read both back.

    The interim release covers files modified before `interim`. Each release is published atomically
    as Parquet and CSV, includes a manifest of file sizes and checksums, and remains readable once
    superseded. A failed publish has no effect, and a rerun publishes only missing releases.
    """
    files = find_deliveries(
        spark, data_dir, landing_dir, has_extension(*TABULAR_EXTENSIONS)
    )
    catalogue = ProcedureCatalogue(Lake(spark, output_dir), sort_by)
    release_numbers = catalogue.publish_in_turn(files, interim, as_of)
    return reduce(DataFrame.union, map(catalogue.read, release_numbers)).select(
        *(
            "release_number",
            "file_format",
            "position",
            "path",
            "is_fresh",
            "procedure_id",
        ),
        *("procedure_name_original", "procedure_type", "territorial_code", "fee_eur"),
    )


def procedure_release_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the source files of every procedure catalogue release, with sizes and checksums.

    Without `output_dir`, the releases are first published from the archive to a scratch directory.
    """
    catalogue = ProcedureCatalogue(Lake(spark, output_dir))
    if output_dir is None:
        files = find_deliveries(
            spark, data_dir, None, has_extension(*TABULAR_EXTENSIONS)
        )
        catalogue.publish_in_turn(
            files, presets.INTERIM_RELEASE, presets.COLLECTION_END
        )
    later_manifests = map(
        catalogue.deliveries, range(2, catalogue.releases.count() + 1)
    )
    return reduce(DataFrame.union, later_manifests, catalogue.deliveries(1))
