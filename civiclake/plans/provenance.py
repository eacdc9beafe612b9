"""Provenance jobs: source inventory, raw layer ingestion and landing zone audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.operators import provenance
from civiclake.operators.common.skew import latest_per_key, adaptive_lookup
from civiclake.sources.deliveries import Deliveries
from civiclake.sources.files import Folder, store_files
from civiclake.sources.lake import SOURCE_INVENTORY, Dataset, Lake, quarantine
from civiclake.sources.landing import LandingZone, find_deliveries
from civiclake.sources.manifests import parse_manifests
from civiclake.sources.merge_table import MergeTable
from civiclake.sources.tables import load_input, load_optional_input
from civiclake.storage import checkpoint


def _load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "source_catalogue")


def _get_deliveries(spark: SparkSession, landing_dir: str) -> Deliveries:
    return LandingZone(Folder(spark, landing_dir)).deliveries


def scan_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all download manifests into a typed table, keeping rows for malformed manifests."""
    return parse_manifests(load_input(spark, data_dir, "download_manifests"))


def build_source_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the source inventory with each source's last successful download time.

    Sources with an unknown status are quarantined, or fail the job if `strict` is set.
    """
    lake = Lake(spark, output_dir)
    catalogue = _load_catalogue(spark, data_dir)
    manifests = parse_manifests(
        load_optional_input(spark, data_dir, "download_manifests")
    )
    inventory = provenance.source_inventory(catalogue, manifests)
    if strict:
        provenance.require_valid_statuses(catalogue)
    # Return checkpointed rows instead of rereading the output: CSV reads empty strings as null.
    inventory = checkpoint(inventory)
    rejected_sources = provenance.get_rejected_sources(catalogue)
    lake.publish_all(
        {SOURCE_INVENTORY: inventory, quarantine("sources"): rejected_sources}
    )
    return inventory


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogued sources by category and status."""
    grouped_sources = _load_catalogue(spark, data_dir).groupBy(
        "source_category", "status"
    )
    return grouped_sources.agg(F.count("*").alias("source_count"))


def pending_legal_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legislation sources that have no automated download yet."""
    return provenance.get_manual_sources(
        _load_catalogue(spark, data_dir), "legislation"
    )


def invalid_source_statuses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count sources by invalid status. If `strict` is set, raise on any invalid status."""
    catalogue = _load_catalogue(spark, data_dir)
    if strict:
        provenance.require_valid_statuses(catalogue)
    return provenance.count_invalid_statuses(catalogue)


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Copy valid files unchanged to the raw layer and write a manifest record for each.

    Empty files and malformed JSON are listed in the quarantine and never overwrite a stored file.
    A stored file with identical content is reused for seven days, unless `force` is set. Manifest
    records are upserted by path, so a file keeps its record for as long as it is stored.

    Files are read from the archive, or from `landing_dir` if given. Files in `landing_dir` may be
    of any size, and their source ID comes from their sidecar manifest.
    """
    lake = Lake(spark, output_dir)
    is_accepted = F.col("verdict") == "accepted"
    if landing_dir is None:
        landing_folder, source_col = None, "content"
        deliveries = provenance.inspect_deliveries(
            load_input(spark, data_dir, "landed_files")
        )
    else:
        landing_folder = Folder(spark, landing_dir)
        source_col = "name"
        landing_zone = LandingZone(landing_folder)
        sources = landing_zone.provenance().select("path", "source_id")
        deliveries = landing_folder.spread(
            landing_zone.deliveries.inspect().join(sources, "path")
        )
    stored_files = store_files(
        deliveries.withColumn(source_col, F.when(is_accepted, F.col(source_col))),
        lake.folder("raw"),
        reuse_days=None if force else presets.MAX_FILE_AGE_DAYS,
        origin=landing_folder,
    )
    metadata_cols = ("source_name", "institution", "official_url", "license")
    sources = _load_catalogue(spark, data_dir).select("source_id", *metadata_cols)
    landed_files = adaptive_lookup(
        checkpoint(stored_files), sources, ["source_id"], ["path"]
    ).select(
        *("path", "source_id", "verdict", "sha256", "content_length"),
        F.col("modified_at").alias("retrieved_at"),
        *metadata_cols,
        *("stored_as", "reused"),
    )
    manifest = MergeTable(
        spark,
        lake.folder("manifests", "history"),
        lambda records: latest_per_key(records, ["path"], ["checked_at"]),
    )
    manifest.merge(
        landed_files.where(is_accepted).withColumn("checked_at", F.current_timestamp())
    )
    lake.publish_all(
        {
            Dataset("raw_files", "manifests", ("json",)): manifest.read().drop(
                "verdict"
            ),
            quarantine("landed_files"): landed_files.where(~is_accepted).select(
                "path", "verdict"
            ),
        }
    )
    return landed_files.drop("stored_as", "reused")


def file_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = presets.COLLECTION_END,
    force: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Flag raw files that must be downloaded again because they are missing, empty or stale.

    For a `landing_dir`, only the directory listing is used; no files are opened.
    """
    if landing_dir is None:
        archive = load_input(spark, data_dir, "landed_files", spread=False)
        files = archive.withColumn("size", F.length("content").cast("bigint"))
    else:
        files = _get_deliveries(spark, landing_dir).entries
    manifests = load_optional_input(spark, data_dir, "download_manifests", spread=False)
    return provenance.check_freshness(files, manifests, as_of, force)


def landing_inventory(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = presets.COLLECTION_END,
    landing_dir: str | None = None,
) -> DataFrame:
    """Summarise landed file counts, sizes and freshness by folder and extension, opening no files."""
    files = find_deliveries(spark, data_dir, landing_dir, F.lit(True))
    return provenance.build_folder_inventory(files.entries, as_of)


def verify_landed_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Verify each landed file's size and checksum against its manifest."""
    if landing_dir is None:
        archive = load_input(spark, data_dir, "landed_files", spread=False)
        files = provenance.inspect_deliveries(archive)
    else:
        files = _get_deliveries(spark, landing_dir).fingerprints()
    return provenance.verify_files(files, scan_manifests(spark, data_dir))


def download_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's download history, flagging downloads whose content changed."""
    return provenance.build_download_history(scan_manifests(spark, data_dir))
