"""Jobs for legal acts and provisions: screening, version history and citation analysis."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.operators.common.graphs import Graph
from civiclake.operators.legal import citations, legislation, scoring, screening
from civiclake.operators.legal.obligations import (
    evaluate_obligation_extraction,
    parse_obligations,
)
from civiclake.sources.lake import LEGAL_ACTS, LEGAL_PROVISIONS, Dataset, Lake
from civiclake.sources.tables import load_input, load_optional_input
from civiclake.storage import checkpoint

log = logging.getLogger(__name__)


def _load_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "legal_acts")


def _load_provisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "legal_provisions")


def _load_citation_graph(spark: SparkSession, data_dir: str) -> Graph:
    return citations.build_citation_graph(
        _load_provisions(spark, data_dir), _load_acts(spark, data_dir)
    )


def screen_legal_provisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish acts and provisions, flagging provisions for obligations, deadlines, permits, etc.

    A missing or empty source produces an empty table so downstream readers see a stable schema.
    """
    lake = Lake(spark, output_dir)
    flagged = screening.flag_provisions(
        load_optional_input(spark, data_dir, "legal_provisions")
    )
    acts = load_optional_input(spark, data_dir, "legal_acts", spread=False)
    return lake.publish_all({LEGAL_PROVISIONS: flagged, LEGAL_ACTS: acts})[
        LEGAL_PROVISIONS
    ]


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provisions matched by each screening flag."""
    return screening.count_flags(
        screening.flag_provisions(_load_provisions(spark, data_dir))
    )


def flag_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each screening flag's precision and recall against manual review labels."""
    reviews = load_input(spark, data_dir, "provision_reviews")
    return scoring.compute_flag_precision_recall(
        _load_provisions(spark, data_dir), reviews
    )


def act_screening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each act's provisions flagged for possible obligations, deadlines or sanctions."""
    return screening.flags_by_act(
        _load_acts(spark, data_dir), _load_provisions(spark, data_dir)
    )


def extract_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number of days from each deadline phrase."""
    return screening.deadlines(_load_provisions(spark, data_dir))


def extract_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract obligations from flagged provisions, classified by subject type and action type."""
    return parse_obligations(_load_provisions(spark, data_dir))


def obligation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate extracted obligations against manual annotations, by type."""
    return evaluate_obligation_extraction(
        load_input(spark, data_dir, "annotated_provisions")
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 30, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of provisions per flag for manual review of each rule."""
    return screening.sample_per_flag(_load_provisions(spark, data_dir), size, seed)


def score_provisions_for_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on manual review labels and score how likely each provision is to impose an obligation.

    The published report compares the model with the rule-based baseline on held-out rows.
    """
    lake = Lake(spark, output_dir)
    reviews = load_input(spark, data_dir, "provision_reviews")
    scores = lake.publish(
        Dataset("provision_scores", "processed"),
        scoring.score_provisions(_load_provisions(spark, data_dir), reviews),
    )
    metrics = scoring.compute_roc_auc(scores)
    report = lake.publish(Dataset("provision_score_quality", "quality"), metrics)
    log.info("Obligation model: %s", [row.asDict() for row in report.take(2)])
    return scores.drop(screening.ANY_FLAG)


def parse_act_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each act's date columns and count the values that fail to parse."""
    return legislation.act_dates(_load_acts(spark, data_dir))


def legal_stock_by_year(
    spark: SparkSession,
    data_dir: str,
    first_year: int = presets.FIRST_ANALYSIS_YEAR,
    last_year: int = presets.LAST_ANALYSIS_YEAR,
) -> DataFrame:
    """Count the acts published, repealed and in force, by type and year."""
    return legislation.count_acts_by_year(
        _load_acts(spark, data_dir), first_year, last_year
    )


def amendment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amendment frequency per provision location (act, article, paragraph and letter)."""
    return legislation.summarize_amendments(_load_provisions(spark, data_dir))


def amendment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much text each amendment changed and which screening flags it set or cleared."""
    return legislation.compute_amendment_effects(_load_provisions(spark, data_dir))


def provisions_in_force(
    spark: SparkSession, data_dir: str, day: date = presets.LAW_AS_OF
) -> DataFrame:
    """Return the version in force on `day` at each provision location and report overlaps."""
    return legislation.get_versions_in_force(_load_provisions(spark, data_dir), day)


def act_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations in each act's provisions and resolve them to known acts."""
    return citations.count_act_citations(
        _load_provisions(spark, data_dir), _load_acts(spark, data_dir)
    )


def act_citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score acts by PageRank to identify where simplification would have the widest impact."""
    graph = _load_citation_graph(spark, data_dir)
    ranked = graph.degrees().join(graph.page_rank(), "node")
    return ranked.toDF("act_id", "cites_count", "cited_by_count", "score")


def act_reference_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each act's shortest citation distance from any act cited directly by a procedure."""
    graph = _load_citation_graph(spark, data_dir)
    procedures = load_input(spark, data_dir, "administrative_procedures")
    source_nodes = checkpoint(
        citations.resolve_legal_bases(procedures, _load_acts(spark, data_dir))
        .groupBy(F.col("act_id").alias("node"))
        .agg(F.count("*").alias("procedure_count"))
        .dropna()
    )
    return (
        graph.nodes.join(graph.depths_from(source_nodes), "node", "left")
        .join(source_nodes, "node", "left")
        .fillna({"procedure_count": 0})
        .withColumnRenamed("node", "act_id")
    )


def approx_act_reach(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    """Estimate the number of acts reachable from each act within `steps` citation hops."""
    graph = _load_citation_graph(spark, data_dir)
    reach = graph.degrees().drop("in_degree").join(graph.estimate_reach(steps), "node")
    return reach.toDF("act_id", "direct_count", "reach_estimate")
