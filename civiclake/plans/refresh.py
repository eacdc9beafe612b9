"""Full refresh pipeline, from the raw inputs to the quality report and chart data.

Steps exchange data only through stored datasets, and each overwrites its own outputs. Any step can
therefore run on its own, and an interrupted refresh is safe to rerun.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.operators.common import summaries
from civiclake.operators.cubes import releases, series
from civiclake.operators.indicators import (
    combine_indicators,
    compute_indicators_by_type,
    build_observation_indicators,
)
from civiclake.operators.registry import profiles, territories
from civiclake.plans.cubes import clean_cube_observations
from civiclake.plans.legal import screen_legal_provisions
from civiclake.plans.procedures import clean_procedures
from civiclake.plans.provenance import build_source_inventory
from civiclake.plans.quality import publish_quality_report
from civiclake.plans.registry import clean_registry
from civiclake.plans.territories import publish_comparisons
from civiclake.session import run_concurrently
from civiclake.sources import lake as datasets
from civiclake.sources.lake import Dataset, Lake
from civiclake.sources.tables import load_input

log = logging.getLogger(__name__)

PUBLISHED = (
    datasets.AUTHORITIES,
    datasets.LEGAL_ACTS,
    datasets.LEGAL_PROVISIONS,
    datasets.PROCEDURES,
    datasets.CUBE_OBSERVATIONS,
    datasets.SOURCE_INVENTORY,
    datasets.INDICATORS,
    datasets.TERRITORIAL_COMPARISONS,
    datasets.QUALITY_REPORT,
)


def _read_cube_indicators(lake: Lake) -> DataFrame:
    observations = lake.read(datasets.CUBE_OBSERVATIONS)
    catalog = lake.read(datasets.CUBE_CATALOG)
    return build_observation_indicators(releases.keep_current(observations, catalog))


def _refresh_indicators(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    lake = Lake(spark, output_dir)
    indicators = combine_indicators(
        compute_indicators_by_type(lake.read(datasets.AUTHORITIES)),
        _read_cube_indicators(lake),
        load_input(spark, data_dir, "source_catalogue"),
    )
    lake.publish(datasets.INDICATORS, indicators)


def _refresh_comparisons(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    lake = Lake(spark, output_dir)
    publish_comparisons(lake, data_dir, lake.read(datasets.AUTHORITIES))


def _refresh_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    publish_quality_report(Lake(spark, output_dir))


def _refresh_charts(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    lake = Lake(spark, output_dir)
    top_types = profiles.get_most_frequent_types(lake.read(datasets.AUTHORITIES))
    ranking = territories.rank_regions(
        lake.read(datasets.TERRITORIAL_COMPARISONS),
        presets.DIGITAL_ADDRESS_SHARE.regional_name,
    )
    series_pivot = series.pivot_by_territory(
        series.select_comparable_series(_read_cube_indicators(lake))
    )
    for name, df, sort_col in (
        ("top_authority_types", top_types, "position"),
        ("regional_address_ranking", ranking, "position"),
        ("series_pivot", series_pivot, "period_year"),
    ):
        lake.publish(Dataset(name, "charts", ("csv",), (sort_col,)), df)


# Steps within a phase are independent, so they run concurrently. The registry runs first: if it is
# missing or empty, the refresh fails before any output is overwritten.
PHASES = (
    {"registry": clean_registry},
    {
        "inventory": build_source_inventory,
        "legal": screen_legal_provisions,
        "procedures": clean_procedures,
        "cubes": clean_cube_observations,
    },
    {"indicators": _refresh_indicators, "comparisons": _refresh_comparisons},
    {"quality": _refresh_quality_report, "charts": _refresh_charts},
)
STEPS = tuple(name for phase in PHASES for name in phase)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: tuple[str, ...] = STEPS,
) -> DataFrame:
    """Run the selected steps in phase order and return the row count of each stored dataset."""
    if not steps or not set(steps) <= set(STEPS):
        raise ValueError(
            f"Cannot run {list(steps)}: choose steps from {', '.join(STEPS)}"
        )
    lake = Lake(spark, output_dir)
    for phase in PHASES:
        if selected_steps := [name for name in phase if name in steps]:
            log.info("Refreshing %s under %s", ", ".join(selected_steps), lake.root)
            jobs = (
                partial(phase[name], spark, data_dir, lake.root)
                for name in selected_steps
            )
            run_concurrently(spark, jobs)

    tables = {
        dataset.name: df
        for dataset in PUBLISHED
        if (df := lake.find(dataset)) is not None
    }
    layer_map = F.create_map(
        *(
            F.lit(value)
            for dataset in PUBLISHED
            for value in (dataset.name, dataset.layer)
        )
    )
    return summaries.row_counts(tables).select(
        "dataset_name", layer_map[F.col("dataset_name")].alias("layer"), "row_count"
    )
