"""Evaluate screening flags and score provisions using labels from manual reviews.

The model has a fixed number of hashed features, so scoring is a single pass without a shuffle.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import safe_ratio
from civiclake.functions.text import clean_lower
from civiclake.operators.common.learning import holdout_split, words
from civiclake.operators.common.sequences import Sequences
from civiclake.operators.common.skew import latest_retrieved_per_key, latest_per_key
from civiclake.operators.legal.screening import (
    ANY_FLAG,
    flag_provisions,
    latest_flags,
    single_flags,
)
from civiclake.storage import checkpoint, stage


def get_final_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `label` for each reviewed provision."""
    labelled = reviews.select(
        "provision_id",
        "reviewed_at",
        "review_id",
        F.col("imposes_obligation").alias("label"),
    ).dropna(subset="label")
    latest = latest_per_key(labelled, ["provision_id"], ["reviewed_at", "review_id"])
    return latest.select("provision_id", "label")


def score_provisions(
    provisions: DataFrame, reviews: DataFrame, num_features: int = 2**15
) -> DataFrame:
    """Score each provision's latest text with a bag-of-words logistic regression model.

    The result also includes the screening flag as a baseline for comparison.
    """
    split = holdout_split("label", F.sha2("provision_id", 256))
    labels = stage(get_final_labels(reviews))
    texts = provisions.select("provision_id", "retrieved_at", "provision_text")
    terms = words(clean_lower("provision_text"))
    labelled = texts.join(labels.where(split == "train"), "provision_id")
    train = checkpoint(
        latest_retrieved_per_key(labelled, "provision_id").select(
            terms.alias("terms"), F.col("label").cast("double")
        )
    )

    positive_rate = train.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        scored = texts.withColumn("score", F.coalesce(F.lit(positive_rate), F.lit(0.5)))
    else:
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        model = Pipeline(
            stages=[hashing_tf, LogisticRegression(regParam=0.5, maxIter=20)]
        ).fit(train)
        scored = model.transform(texts.withColumn("terms", terms)).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    scores = flag_provisions(scored).select(
        "provision_id", "retrieved_at", "score", ANY_FLAG
    )
    return (
        latest_retrieved_per_key(scores, "provision_id")
        .join(labels, "provision_id", "left")
        .select("provision_id", split.alias("split"), "label", "score", ANY_FLAG)
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the test split for the model score and the screening flag."""
    score_columns = ["score", ANY_FLAG]
    counts_by_score = (
        scored.where("split = 'test'")
        .select("label", *(F.col(name).cast("double") for name in score_columns))
        .unpivot("label", score_columns, "ranking", "level")
        .groupBy("ranking", "level")
        .agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no"))
    )
    ranked = Sequences.of(counts_by_score, ["ranking"], ["level"]).with_columns(
        running_sum={"no_upto": F.col("no")}
    )
    concordant_pairs = F.sum(F.col("yes") * (F.col("no_upto") - F.col("no") / 2))
    return ranked.rows.groupBy("ranking").agg(
        F.sum(F.col("yes") + F.col("no")).alias("test_rows"),
        safe_ratio(concordant_pairs, F.sum("yes").cast("double") * F.sum("no")).alias(
            "roc_area"
        ),
    )


def compute_flag_precision_recall(
    provisions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute precision and recall for each flag on the labelled provisions.

    `precision` is the fraction of flagged provisions that impose an obligation. `recall` is the
    fraction of provisions imposing an obligation that are flagged.
    """
    labelled = latest_flags(provisions).join(get_final_labels(reviews), "provision_id")
    is_flagged = F.col("raised")
    is_obligation = F.col("label")
    true_positives = F.count_if(is_flagged & is_obligation)
    return (
        labelled.unpivot("label", [*single_flags(labelled), ANY_FLAG], "flag", "raised")
        .groupBy("flag")
        .agg(
            F.count_if(is_flagged).alias("reviewed_count"),
            true_positives.alias("confirmed_count"),
            safe_ratio(true_positives, F.count_if(is_flagged)).alias("precision"),
            safe_ratio(true_positives, F.count_if(is_obligation)).alias("recall"),
        )
    )
