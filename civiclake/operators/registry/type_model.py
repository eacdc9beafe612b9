"""Naive Bayes classifier that predicts an authority's type from its name.

The model is a table of counts by word and type, so it retains every type and word regardless of
cardinality or frequency as the registry grows. The most frequent words are broadcast, up to a fixed
size limit, and the rest are joined to the names. Types are then scored locally in the task that
holds each name, so (name, type) pairs are never shuffled or stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import safe_ratio
from civiclake.operators.common.learning import holdout_split, words
from civiclake.operators.common.ranking import with_positions
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.operators.registry.type_scores import WordCounts
from civiclake.storage import checkpoint, release, stage

MAX_BROADCAST_BYTES = 16 << 20

_NAME = "authority_name_standardized"
_TYPE = "authority_type"
_USE_BYTES = 24


def _most_frequent_type(rows: DataFrame) -> Column:
    counts_df = rows.where("split = 'train'").groupBy(_TYPE).count()
    return counts_df.orderBy(F.desc("count"), _TYPE).limit(1).select(_TYPE).scalar()


def _distinct_words() -> Column:
    return F.sort_array(F.array_distinct(words(_NAME)))


def _explode_words() -> Column:
    return F.explode(_distinct_words()).alias("word")


@dataclass(frozen=True)
class _Model:
    """Fitted naive Bayes counts.

    `types` gives each type a `position`, ordered by row count and name. `vocabulary` holds each
    word's per-type counts in `uses`.
    """

    types: DataFrame
    vocabulary: DataFrame
    train_rows: int
    largest_type_rows: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> "_Model":
        type_counts_df = train_df.groupBy(_TYPE).agg(F.count("*").alias("type_rows"))
        types_df = checkpoint(
            with_positions(type_counts_df.orderBy("type_rows", _TYPE))
        )
        word_counts_df = (
            train_df.select(_TYPE, _explode_words()).groupBy(_TYPE, "word").count()
        )
        per_type_counts = F.sort_array(
            F.collect_list(F.struct("position", "type_rows", "count"))
        )
        vocabulary_df = (
            adaptive_lookup(word_counts_df, types_df, [_TYPE], ["word"])
            .groupBy("word")
            .agg(F.sum("count").alias("word_rows"), per_type_counts.alias("uses"))
        )
        totals = types_df.agg(F.sum("type_rows"), F.max("type_rows")).fillna(1).first()
        return cls(types_df, stage(vocabulary_df), *totals)

    def _is_common(self) -> Column:
        """Return a predicate for the most frequent words that together fit `MAX_BROADCAST_BYTES`."""
        frequency_bucket = F.floor(F.log2("word_rows"))
        size_bytes = F.sum(
            F.octet_length("word") + F.size("uses").cast("bigint") * _USE_BYTES
        )
        remaining_bytes = MAX_BROADCAST_BYTES
        for bucket, bucket_bytes in sorted(
            self.vocabulary.groupBy(frequency_bucket).agg(size_bytes).collect()
        )[::-1]:
            if (remaining_bytes := remaining_bytes - bucket_bytes) < 0:
                return frequency_bucket > bucket
        return F.lit(True)

    def candidates(self, names: DataFrame, max_types: int) -> DataFrame:
        """Return the `position` of the most likely type for each name with an in-vocabulary word."""
        is_common = self._is_common()
        totals = (self.train_rows, self.largest_type_rows)
        common_vocab_df = self.vocabulary.where(is_common).select("word", "uses")
        rare_vocab_df = self.vocabulary.where(~is_common).select("word", "uses")
        unmatched_df = names.select("name_id", _explode_words()).join(
            F.broadcast(common_vocab_df), "word", "left_anti"
        )
        rare_matches_df = (
            adaptive_lookup(unmatched_df, rare_vocab_df, ["word"], ["name_id"], "inner")
            .groupBy("name_id")
            .agg(F.collect_list(F.struct("word", "uses")).alias("rare"))
        )
        broadcast_vocab = names.sparkSession.sparkContext.broadcast(
            common_vocab_df.toArrow()
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_words = batch["words"].flatten()
                rare_vocab = pa.table(
                    pa.RecordBatch.from_struct_array(batch["rare"].flatten())
                )
                common_vocab = broadcast_vocab.value.filter(
                    pc.is_in(broadcast_vocab.value["word"], batch_words)
                )
                batch_vocab = pa.concat_tables(
                    [common_vocab.cast(rare_vocab.schema), rare_vocab]
                )
                word_ids = (
                    pc.index_in(batch_words, batch_vocab["word"])
                    .fill_null(-1)
                    .to_numpy()
                    .astype(int)
                )
                name_ids = np.repeat(
                    np.arange(len(batch)), batch["words"].value_lengths()
                )
                word_counts = WordCounts(batch_vocab["uses"].combine_chunks(), *totals)
                predictions = word_counts.likeliest(
                    name_ids[word_ids >= 0], word_ids[word_ids >= 0], max_types
                )
                row_indices = np.flatnonzero(predictions)
                yield pa.record_batch(
                    {
                        _NAME: batch[_NAME].take(row_indices),
                        "position": predictions[row_indices],
                    }
                )

        return (
            names.join(rare_matches_df.hint("merge"), "name_id", "left")
            .select(_NAME, _distinct_words().alias("words"), "rare")
            .mapInArrow(predict_batches, f"{_NAME} string, position bigint")
        )


def _predict_types_from_words(
    names: DataFrame, model: _Model, max_types: int
) -> DataFrame:
    """Return each name's `predicted_type`, chosen from the types that share a word with it."""
    # Use a surrogate key to avoid shuffling the full name once per word.
    keyed_names_df = stage(names.withColumn("name_id", F.monotonically_increasing_id()))
    predictions_df = stage(model.candidates(keyed_names_df, max_types))
    release(keyed_names_df)
    types_df = model.types.select("position", F.col(_TYPE).alias("predicted_type"))
    return adaptive_lookup(predictions_df, types_df, ["position"], [_NAME]).drop(
        "position"
    )


def predict_types(authorities: DataFrame, narrow_types: int = 32) -> DataFrame:
    """Predict a type for each named authority, using the majority class if no word is known.

    Words that occur in at most `narrow_types` types are used first to generate candidates. This
    affects performance only, not the predictions.
    """
    split = holdout_split(_TYPE, "authority_id").alias("split")
    split_df = stage(
        authorities.where(F.col(_NAME) != "").select("entry_id", split, _TYPE, _NAME)
    )
    model = _Model.fit(split_df.where("split = 'train'"))
    predictions_df = _predict_types_from_words(
        split_df.select(_NAME).distinct(), model, narrow_types
    )
    release(model.vocabulary)
    predicted_type = F.coalesce("predicted_type", _most_frequent_type(split_df)).alias(
        "predicted_type"
    )
    joined_df = adaptive_lookup(split_df, predictions_df, [_NAME], ["entry_id"])
    return joined_df.select("entry_id", "split", _TYPE, predicted_type)


def evaluate_type_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the test-set accuracy of the model and of a majority-class baseline."""
    actual_type = F.col(_TYPE)
    majority_type = _most_frequent_type(predictions)
    matches_df = predictions.where("split = 'test'").select(
        (actual_type == F.col("predicted_type")).alias("model"),
        (actual_type == majority_type).alias("baseline"),
    )
    return matches_df.agg(
        F.count("*").alias("test_rows"),
        safe_ratio(F.count_if("model"), F.count("*")).alias("accuracy"),
        safe_ratio(F.count_if("baseline"), F.count("*")).alias("baseline_accuracy"),
    )
