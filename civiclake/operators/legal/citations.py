"""Extract citations such as "legge n. 12/2004" from free text and resolve them to known acts."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.dates import parse_date
from civiclake.functions.expressions import (
    ColumnOrName,
    evaluate_once,
    first_true,
    alias_columns,
    named_struct,
    reusable,
)
from civiclake.functions.text import clean_lower
from civiclake.operators.common.graphs import Graph
from civiclake.operators.common.skew import latest_retrieved_per_key, adaptive_lookup
from civiclake.storage import checkpoint

CITATION_KEY = ("cited_type", "cited_number", "cited_year")


@reusable
def find_citations(
    text: ColumnOrName,
    act_types: Sequence[str] = presets.ACT_TYPES,
    with_article: bool = False,
) -> Column:
    """Extract the type, number and year of every citation in `text`, in order of appearance.

    `with_article` adds `cited_article`: X if "art. X, " directly precedes the citation, else "".
    """
    type_pattern = "|".join(map(re.escape, sorted(act_types, key=len, reverse=True)))
    pattern = rf"(?<![\p{{L}}\p{{N}}])({type_pattern}) n\. ?([0-9]+)/([0-9]{{4}})(?![\p{{L}}\p{{N}}])"
    fields = CITATION_KEY
    if with_article:
        pattern, fields = rf"(?:art\. ([^ ,]+), )?{pattern}", (
            "cited_article",
            *CITATION_KEY,
        )

    def extract_matches(cleaned: Column) -> Column:
        return F.when(
            cleaned.contains(" n."), F.regexp_extract_all(cleaned, F.lit(pattern), 0)
        )

    def parse_citation(citation: Column) -> Column:
        groups = enumerate(fields, start=1)
        return named_struct(
            **{
                name: F.regexp_extract(citation, pattern, group)
                for group, name in groups
            }
        )

    return F.transform(
        evaluate_once(clean_lower(text), extract_matches), parse_citation
    )


def _build_citation_lookup(acts: DataFrame) -> DataFrame:
    """Map each citation key to an `act_id` and `repeal_date`, breaking ties by smallest ID."""
    key_columns = dict(
        zip(CITATION_KEY, map(clean_lower, ("act_type", "act_number", "act_year")))
    )
    keyed_acts = acts.select(
        "act_id", "retrieved_at", "repeal_date", *alias_columns(key_columns)
    )
    return checkpoint(
        latest_retrieved_per_key(keyed_acts, "act_id")
        .groupBy(*CITATION_KEY)
        .agg(F.min(F.struct("act_id", "repeal_date")).alias("act"))
        .select(
            *CITATION_KEY,
            "act.act_id",
            parse_date("act.repeal_date").alias("repeal_date"),
        )
    )


def count_act_citations(provisions: DataFrame, acts: DataFrame) -> DataFrame:
    """Count mentions per citing act and citation, and resolve each citation to an act ID."""
    extracted = provisions.select(
        "provision_id",
        "retrieved_at",
        F.col("act_id").alias("citing_act_id"),
        find_citations("provision_text").alias("citations"),
    )
    mentions = (
        latest_retrieved_per_key(extracted, "provision_id")
        .where(F.col("citing_act_id").isNotNull())
        .select("citing_act_id", F.inline("citations"))
        .groupBy("citing_act_id", *CITATION_KEY)
        .agg(F.count("*").alias("mention_count"))
    )
    resolved = adaptive_lookup(
        mentions, _build_citation_lookup(acts), CITATION_KEY, ["citing_act_id"]
    )
    return resolved.select(
        "citing_act_id",
        *CITATION_KEY,
        F.col("act_id").alias("cited_act_id"),
        "mention_count",
    )


def resolve_legal_bases(
    procedures: DataFrame, acts: DataFrame, as_of: date = presets.LAW_AS_OF
) -> DataFrame:
    """Resolve each procedure's legal basis to acts and report their repeal status on `as_of`."""
    extracted = procedures.select(
        "procedure_id",
        "retrieved_at",
        F.array_distinct(find_citations("legal_basis")).alias("citations"),
    )
    exploded = latest_retrieved_per_key(extracted, "procedure_id").select(
        "procedure_id", F.inline_outer("citations")
    )
    citation = F.concat(
        "cited_type", F.lit(" n. "), "cited_number", F.lit("/"), "cited_year"
    )
    state_conditions = {
        "no_citation": citation.isNull(),
        "unresolved": F.col("act_id").isNull(),
        "repealed": F.col("repeal_date") <= as_of,
    }
    return adaptive_lookup(
        exploded, _build_citation_lookup(acts), CITATION_KEY, ["procedure_id"]
    ).select(
        "procedure_id",
        citation.alias("citation"),
        "act_id",
        "repeal_date",
        first_true(state_conditions, "not_repealed").alias("basis_state"),
    )


def extract_cited_scopes(procedures: DataFrame, acts: DataFrame) -> DataFrame:
    """Return the sorted `scopes` (whole acts or articles) in each procedure's legal basis.

    A whole-act scope has an empty `article` and subsumes that act's articles, so no scopes overlap.
    """
    citations = F.array_distinct(find_citations("legal_basis", with_article=True))
    extracted = procedures.select(
        "procedure_id", "retrieved_at", citations.alias("citations")
    )
    latest = latest_retrieved_per_key(extracted, "procedure_id")
    exploded = latest.select("procedure_id", F.inline_outer("citations"))
    scope = F.when(
        F.col("act_id").isNotNull(),
        named_struct(act_id="act_id", article="cited_article"),
    )

    def is_non_redundant(candidate: Column) -> Column:
        whole_act = candidate.withField("article", F.lit(""))
        return (candidate == whole_act) | ~F.array_contains("scopes", whole_act)

    return (
        adaptive_lookup(
            exploded, _build_citation_lookup(acts), CITATION_KEY, ["procedure_id"]
        )
        .groupBy("procedure_id")
        .agg(F.collect_set(scope).alias("scopes"))
        .withColumn("scopes", F.sort_array(F.filter("scopes", is_non_redundant)))
    )


def build_citation_graph(provisions: DataFrame, acts: DataFrame) -> Graph:
    """Build a directed graph of known acts, with an edge from each to every other act it cites."""
    nodes = checkpoint(acts.select(F.col("act_id").alias("node")).distinct())
    edges = (
        count_act_citations(provisions, acts)
        .select(
            F.col("citing_act_id").alias("source"),
            F.col("cited_act_id").alias("target"),
        )
        .where(F.col("source") != F.col("target"))
    )
    valid_edges = adaptive_lookup(
        edges, nodes.toDF("source"), ["source"], ["target"], "left_semi"
    )
    return Graph(nodes, checkpoint(valid_edges))
