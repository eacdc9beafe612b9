"""Landing zone of delivered files and their optional metadata sidecars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.expressions import first_true
from civiclake.functions.json import decode_utf8
from civiclake.operators.common.skew import latest_per_key
from civiclake.sources.deliveries import Deliveries
from civiclake.sources.files import Folder, unpack_files
from civiclake.sources.manifests import parse_manifests
from civiclake.sources.tables import load_input
from civiclake.storage import checkpoint, new_scratch_path

SIDECAR_SUFFIX = ".metadata.json"

# Maps each provenance column to its source field in the sidecar.
PROVENANCE = {
    "source_id": "source_id",
    "source_url": "official_url",
    "retrieved_at": "retrieved_at",
}


def find_deliveries(
    spark: SparkSession, data_dir: str, landing_dir: str | None, condition: Column
) -> Deliveries:
    """Return the deliveries in `landing_dir` that match `condition`.

    If `landing_dir` is None, matching files are restored from the archive to a scratch folder.
    """
    if landing_dir is None:
        archive_df = load_input(spark, data_dir, "landed_files").where(condition)
        landing_dir = unpack_files(archive_df, new_scratch_path(spark, "landing"))
    return Deliveries.of(Folder(spark, landing_dir)).where(condition)


def sidecar_path() -> Column:
    """Build the sidecar path by replacing the last extension of `path` with `SIDECAR_SUFFIX`."""
    return F.concat(F.regexp_replace("path", r"\.[^./]*\z", ""), F.lit(SIDECAR_SUFFIX))


def with_sidecar_files(archive_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Union archived files with the latest manifest for each sidecar, as `path` and `content`.

    A sidecar is dropped if its path collides with a delivery.
    """
    order_cols = ["written_at", "manifest_id"]
    candidates_df = manifests_df.select(
        sidecar_path().alias("path"), "body", *order_cols
    )
    sidecars_df = latest_per_key(candidates_df, ["path"], order_cols).join(
        archive_df, "path", "left_anti"
    )
    sidecar_files_df = sidecars_df.select(
        "path", F.col("body").cast("binary").alias("content")
    )
    return archive_df.select("path", "content").union(sidecar_files_df)


class LandingZone:
    """A landing folder, listed once and split into `deliveries` and `sidecars`.

    Files are classified by suffix, but a `path` in `known_deliveries_df` is always a delivery.
    """

    def __init__(self, folder: Folder, known_deliveries_df: DataFrame | None = None):
        self.folder = folder
        listing_df = folder.listing
        is_sidecar = F.col("path").endswith(SIDECAR_SUFFIX)
        if known_deliveries_df is not None:
            known_df = known_deliveries_df.where(is_sidecar).select(
                "path", F.lit(True).alias("known")
            )
            listing_df = listing_df.join(known_df, "path", "left")
            is_sidecar &= F.col("known").isNull()
        listing_df = checkpoint(listing_df)
        self.deliveries = Deliveries(
            folder, listing_df.where(~is_sidecar).drop("known")
        )
        self.sidecars = listing_df.where(is_sidecar).drop("known")

    def provenance(self) -> DataFrame:
        """Return each delivery's `sidecar_state` (absent, broken or ok) and provenance columns."""
        bodies_df = self.folder.read(self.sidecars).select(
            F.col("path").alias("sidecar"), decode_utf8("content").alias("body")
        )
        sidecars_df = parse_manifests(
            bodies_df, text_members=tuple(PROVENANCE.values())
        )
        state_conditions = {
            "absent": F.col("is_object").isNull(),
            "broken": ~F.col("is_object"),
        }
        return (
            self.deliveries.entries.select("path", sidecar_path().alias("sidecar"))
            .join(sidecars_df, "sidecar", "left")
            .select(
                "path",
                first_true(state_conditions, "ok").alias("sidecar_state"),
                *(F.col(field).alias(name) for name, field in PROVENANCE.items()),
            )
        )

    def orphaned_sidecars(self) -> DataFrame:
        """Return the `path` of each sidecar with no matching delivery."""
        expected_df = self.deliveries.entries.select(sidecar_path().alias("path"))
        return self.sidecars.select("path").join(expected_df, "path", "left_anti")
