"""Registry profiling: most frequent authority types and approximate distinct counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.expressions import alias_columns
from civiclake.operators.common.summaries import largest_groups


def get_most_frequent_types(authorities: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the most frequent authority types, using a placeholder label for null types."""
    labelled_df = authorities.fillna({"authority_type": presets.UNKNOWN_TYPE_LABEL})
    return largest_groups(labelled_df, ["authority_type"], top_n, "authority_count")


def estimate_distincts_by_region(
    authorities: DataFrame,
    regions: DataFrame,
    columns: Mapping[str, str],
    precision: int = 14,
) -> DataFrame:
    """Estimate the distinct counts of `columns` for each listed region and for the whole table.

    A theta sketch keeps the 2**precision smallest hashes, so it is exact up to that cardinality,
    has a relative error of about 2**(-precision / 2) above it, and is unaffected by duplicates or
    row order. Sketches are merged in two stages so no task receives one from every input partition.
    """
    sketch_aggs = {
        name: F.theta_sketch_agg(column, precision) for name, column in columns.items()
    }
    sketches_df = (
        authorities.withColumn("lane", F.spark_partition_id() % 256)
        .groupBy("region_code", "lane")
        .agg(F.count("*").alias("row_count"), *alias_columns(sketch_aggs))
    )
    # Add a zero-count row so the national total is present even if the registry is empty.
    zero_count_df = authorities.sparkSession.range(1, numPartitions=1).toDF("row_count")
    listed_code = F.when(F.col("region_name").isNotNull(), F.col("region_code"))
    territorial_codes = F.array_compact(
        F.array(listed_code, F.lit(presets.COUNTRY_CODE))
    )
    return (
        sketches_df.join(regions, "region_code", "left")
        .unionByName(zero_count_df, allowMissingColumns=True)
        .withColumn("territorial_code", F.explode(territorial_codes))
        .groupBy("territorial_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, precision)).alias(name)
                for name in columns
            ),
        )
    )
