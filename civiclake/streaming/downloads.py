"""Per-source aggregates over the stream of download manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.sources.manifests import parse_manifests


def summarize_source_updates(manifests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each source's manifest, unreadable and download counts and latest retrieval time."""
    totals = (
        parse_manifests(manifests)
        .groupBy("source_id")
        .agg(
            F.count("*").alias("manifest_count"),
            F.count_if(~F.col("is_object")).alias("unreadable_count"),
            F.count_if("downloaded").alias("download_count"),
            F.max("retrieved_at").alias("last_successful_update"),
        )
    )
    enriched = totals.join(
        catalogue.select("source_id", "source_name"), "source_id", "left"
    )
    return enriched.select(
        "source_id", "source_name", *totals.drop("source_id").columns
    )
