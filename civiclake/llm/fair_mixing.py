"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its queue, including the document, divided by the source's target.
Sorting all queues by that time interleaves the sources so that every prefix of the mix is as close
to the targets as whole documents allow. The mix ends when the budget is exhausted.

Only IDs and sizes are shuffled until the mix is applied. Running totals are computed over range
partitions, so no source has to fit in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.expressions import named_struct
from civiclake.llm.corpus import split_words
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.storage import checkpoint

# Adds a `weight` column to a DataFrame of `source`, `source_size` and `source_rank`. Ranks start
# at 1 and order source names by code point, nulls last.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin to sources sorted by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("source_rank") - 1) % len(weights)).cast("int")
        return sources.withColumn("weight", F.get(F.lit(list(weights)), weight_index))

    return add_weights


def with_running_totals(
    df: DataFrame, order_by: Sequence, **values: Column
) -> DataFrame:
    """Add global running totals ordered by `order_by`, which must have no ties."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = {
        name: F.zeroifnull(F.sum(name).over(offset_window)) for name in values
    }
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    offsets = (
        partitioned_df.groupBy("range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select("range", named_struct(**offset_columns).alias("carried"))
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("carried")[name] + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets), "range")
        .withColumns(totals)
        .drop("range", "carried")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by weight, redistributing any share beyond a source's capacity."""
    weight = F.col("weight")
    capacity = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = capacity < weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return F.least(capacity, weight * words_per_weight)
        words_per_weight = next_words_per_weight


def _document_key() -> Column:
    """Build a composite key that identifies documents even when IDs are null or duplicated."""
    return named_struct(
        doc_id="doc_id", source="source", text=F.xxhash64("text")
    ).alias("document")


@dataclass(frozen=True)
class Mix:
    """A mixing plan: all distinct `documents` and the `schedule` of those sampled.

    Sizes are word counts, with no limit on text length. A null source is treated as a separate
    source. A text with no words has size 0 and is never sampled. Null and duplicate IDs are
    allowed; rows with the same ID, source and text are all counted and are sampled together. Ties
    in finish time are broken by source name. The plan depends only on the rows and the seed, not
    on row order or partitioning. Empty input produces an empty mix, and `apply` preserves other
    columns.
    """

    documents: DataFrame
    schedule: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        budget_share: float = 1.5,
        max_epochs: int = 2,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix with a budget of `budget_share` times the corpus word count.

        Each document is sampled at most `max_epochs` times.
        """
        if max_epochs < 1 or budget_share < 0:
            raise ValueError(
                "max_epochs must be at least 1, and budget_share not negative"
            )
        total_words = F.col("size") * F.col("rows")
        word_count = F.size(split_words("text")).cast("bigint")
        doc_sizes = checkpoint(
            docs.select(_document_key(), "source", word_count.alias("size"))
            .groupBy("document", "source", "size")
            .agg(F.count("*").alias("rows"))
        )
        ranked_sources = with_running_totals(
            doc_sizes.groupBy("source").agg(F.sum(total_words).alias("source_size")),
            [F.asc_nulls_last("source")],
            source_rank=F.lit(1),
            source_end=F.col("source_size"),
        )
        sources = checkpoint(
            weight_fn(ranked_sources).withColumn(
                "weight", F.col("weight").cast("double")
            )
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = sources.withColumn(
            "target", _allocate_budget(sources, budget, max_epochs)
        )
        # Wrap the join key in a struct to make the join null-safe.
        null_safe_key = {"source": F.struct("source")}
        doc_sizes = doc_sizes.withColumns(null_safe_key)
        sources = sources.withColumns(null_safe_key)
        documents = adaptive_lookup(doc_sizes, sources, ["source"], ["document"]).drop(
            "source"
        )

        doc_epochs = (
            documents.where("size > 0 AND target > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
            .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "document"))
        )
        # The running total spans all queues, so subtract earlier sources to get a per-source total.
        queues = with_running_totals(
            doc_epochs, ["source_rank", "epoch", "lot", "document"], end=total_words
        )
        source_running_total = F.col("end") - max_epochs * (
            F.col("source_end") - F.col("source_size")
        )
        finish_times = queues.select(
            "document",
            "size",
            "rows",
            "end",
            (source_running_total / F.col("target")).alias("finish_time"),
        )
        interleaved_df = with_running_totals(
            finish_times, ["finish_time", "end"], position=total_words
        )
        schedule = interleaved_df.where(F.col("position") <= budget)
        return cls(documents, schedule.select("document", "finish_time", "position"))

    def report(self) -> DataFrame:
        """Return each row's `size`, its source's size and `target`, and words sampled (`taken`)."""
        sample_counts = self.schedule.groupBy("document").agg(
            F.count("*").alias("picks")
        )
        return (
            self.documents.join(sample_counts, "document", "left")
            .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .select(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.zeroifnull("picks")).alias("taken"),
                "document.source",
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled rows in mix order, once for each time they are sampled."""
        keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
        return (
            keyed_docs.join(self.schedule, "document")
            .orderBy("position")
            .select("row.*")
        )
