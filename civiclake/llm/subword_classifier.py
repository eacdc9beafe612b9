"""A fastText-style classifier on averaged subword embeddings (Joulin et al., "Bag of tricks", 2016).

Words, word bigrams and character n-grams are hashed into a fixed-size embedding table. A text's
embeddings are mean-pooled, then passed through a linear layer and softmax for class probabilities.

Training uses stochastic gradient descent (SGD) in NumPy with iterative parameter mixing. In each
cycle, every shard of the sample is trained from the same weights in its own task, and the results
are averaged (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron", 2010).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import arrays
from civiclake.llm.corpus import batched_udf
from civiclake.llm.exchange import stage_and_release_shuffle
from civiclake.storage import release, stage

_WEIGHT_BLOCKS = 64
_HASH_BASE = np.uint64(0x100000001B3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    The model has 2**`bucket_bits` embeddings of `dimensions` floats (8 MB by default), regardless
    of data size. It is trained on at most `max_labelled_rows` labelled documents, sampled by id
    hash. Each of the `cycles` runs `shards` tasks, and each task takes `steps` SGD steps.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (3, 4, 5)
    classes: int = 2
    max_labelled_rows: int = 20_000
    shards: int = 8
    cycles: int = 3
    steps: int = 3000
    learning_rate: float = 2.0
    seed: int = 0

    def features(self, text: str | None) -> np.ndarray:
        """Return the hash bucket of every word, word bigram and character n-gram in the text.

        A character n-gram may include the space on either side of its word, but never spans words.
        """
        padded = " ".join(["", *(text or "").split(), ""])
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        in_word = code_points != ord(" ")
        space_idx = np.flatnonzero(~in_word)
        positions = np.arange(len(code_points) - 1) - np.repeat(
            space_idx[:-1], np.diff(space_idx)
        )
        word_hashes = np.add.reduceat(
            arrays.combine_hashes(code_points[:-1], positions.astype(np.uint64)),
            space_idx[:-1],
        )
        # A bigram's hash is the difference of its word hashes, so all doubled words share one embedding.
        hashes = [word_hashes, np.diff(word_hashes)]
        ngram_hashes = code_points
        is_valid = np.ones(len(code_points), bool)
        for length in range(1, max(self.char_ngrams, default=0) + 1):
            if length in self.char_ngrams:
                hashes.append(ngram_hashes[is_valid])
            ngram_hashes = ngram_hashes[:-1] * _HASH_BASE + code_points[length:]
            is_valid = is_valid[:-1] & (in_word[length - 1 : -1] | (length == 1))
        return (
            np.concatenate(hashes) * _HASH_MULTIPLIER
            >> np.uint64(64 - self.bucket_bits)
        ).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig
) -> DataFrame:
    """Sample up to `max_labelled_rows` texts with their `label`, which also bounds the broadcast."""
    valid_labels = (
        labels.where(F.col("label").between(0, settings.classes - 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            "lot", F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(1 << 40))
        )
    )
    hash_threshold = math.ceil(
        2 * (settings.max_labelled_rows + 50) / max(valid_labels.count(), 1) * (1 << 40)
    )
    sampled_labels = valid_labels.where(
        F.col("lot") < min(hash_threshold, 1 << 40)
    ).orderBy("lot", "doc_id")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels.limit(settings.max_labelled_rows)), "doc_id")
        .groupBy("doc_id", "label", (F.col("lot") % settings.shards).alias("shard"))
        .agg(F.max("text").alias("text"))
    )


@dataclass(frozen=True)
class SubwordClassifier:
    """A classifier whose `weights` hold one row per hash bucket, followed by one row per class.

    Null, empty and blank texts have no features and get uniform probabilities, as do all texts if
    the training set was empty. Texts are not truncated. Training ignores rows with a null id or an
    invalid label, and deduplicates by id, keeping the maximum text and the minimum label. Scores
    depend only on the text, so identical texts get identical scores. Empty input gives empty
    output, and other columns are preserved.
    """

    settings: ClassifierConfig
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierConfig = ClassifierConfig(),
    ) -> "SubwordClassifier":
        """Fit a model to `labels`, a DataFrame of `doc_id` and `label`. Training is deterministic."""
        shape = (2**settings.bucket_bits + settings.classes, settings.dimensions)
        weights = (
            np.random.default_rng(settings.seed).uniform(-1, 1, shape)
            / settings.dimensions
        )
        weights[-settings.classes :] = 0
        model = cls(settings, weights.astype(np.float32))
        sample = stage(_sample_labelled_docs(docs, labels, settings))
        for cycle in range(settings.cycles):
            model = model._after_cycle(sample, cycle)
        release(sample)
        return model

    def _after_cycle(self, sample: DataFrame, cycle: int) -> "SubwordClassifier":
        """Run one SGD cycle on every shard and return the averaged model.

        Weights are averaged on the executors, so the driver collects only one model.
        """

        def train_shard(shard: pa.Table) -> pa.Table:
            blocks = np.array_split(
                self._descend(shard.sort_by("doc_id"), cycle), _WEIGHT_BLOCKS
            )
            return pa.table(
                {
                    "shard": pa.repeat(shard["shard"][0], len(blocks)),
                    "block": np.arange(len(blocks)),
                    "weights": [block.tobytes() for block in blocks],
                }
            )

        def average_weights(shard_weights: pa.Table) -> pa.Table:
            weights = arrays.from_blobs(
                shard_weights.sort_by("shard")["weights"], np.float32
            )[0]
            mean = weights.reshape(len(shard_weights), -1).mean(axis=0)
            return pa.table(
                {"block": shard_weights["block"][:1], "weights": [mean.tobytes()]}
            )

        averaged = stage_and_release_shuffle(
            sample.withColumn("shard", F.col("shard").cast("int"))
            .repartitionById(self.settings.shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "shard int, block bigint, weights binary")
            .groupBy("block")
            .applyInArrow(average_weights, "block bigint, weights binary")
        )
        weights = arrays.from_blobs(
            averaged.toArrow().sort_by("block")["weights"], np.float32
        )[0]
        release(averaged)
        return (
            replace(self, weights=weights.reshape(self.weights.shape))
            if len(weights)
            else self
        )

    def _descend(self, shard: pa.Table, cycle: int) -> np.ndarray:
        """Run one cycle of per-example SGD. The learning rate decays to zero across all cycles."""
        settings = self.settings
        weights = self.weights.copy()
        examples = []
        output_weights = weights[-settings.classes :]
        for text, label in zip(shard["text"], shard["label"].to_pylist()):
            buckets, counts = np.unique(
                settings.features(text.as_py()), return_counts=True
            )
            frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
            examples.append((buckets.astype(np.int32), frequencies, label))

        rng = np.random.default_rng([settings.seed, cycle])
        epochs = range(math.ceil(settings.steps / len(examples)))
        order = np.concatenate([rng.permutation(len(examples)) for _ in epochs])
        for step, example_idx in enumerate(order):
            buckets, frequencies, label = examples[example_idx]
            learning_rate = settings.learning_rate * (
                1 - (cycle + step / len(order)) / settings.cycles
            )
            embeddings = weights.take(buckets, axis=0)
            hidden = frequencies @ embeddings
            error = _softmax(output_weights @ hidden)
            error[label] -= 1
            # Damp the step by the curvature to avoid overshooting on very short texts.
            curvature = (
                hidden @ hidden
                + (frequencies @ frequencies) * np.square(output_weights).sum()
            )
            error *= learning_rate / (1 + learning_rate * curvature / 4)
            weights[buckets] = embeddings - np.outer(
                frequencies, error @ output_weights
            )
            output_weights -= np.outer(error, hidden)
        return weights

    def score(self, docs: DataFrame, label: int = 1) -> DataFrame:
        """Add a `score` column with the predicted probability of class `label`."""
        settings = self.settings
        n_classes = self.settings.classes
        # The output layer is linear, so it can be applied to each embedding before averaging.
        logits = self.weights[-n_classes:] @ self.weights[:-n_classes].T

        def predict_proba(text: str | None) -> float:
            buckets = settings.features(text)
            logit_sums = logits.take(buckets, axis=1).sum(axis=1, dtype=np.float64)
            return _softmax(logit_sums / max(len(buckets), 1))[label]

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(predict_proba, texts.to_pylist()), pa.float64())

        return docs.withColumn("score", batched_udf(score_batch, "double")("text"))
