"""The queue of flagged provisions awaiting manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import named_struct
from civiclake.operators.legal.screening import flag_provisions, single_flags


def compute_review_states(provisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each provision's latest flag count, undecided review count and `waiting` status.

    Both streams are unioned and aggregated by provision, so a review may arrive before its
    provision, and no text is kept in the state store.
    """
    flagged = flag_provisions(provisions)
    flag_count = sum(F.col(name).cast("int") for name in single_flags(flagged))
    snapshot = named_struct(
        retrieved_at="retrieved_at", act_id="act_id", flag_count=flag_count
    )
    review_statuses = reviews.select(
        "provision_id", F.col("imposes_obligation").isNull().alias("open")
    )
    return (
        flagged.select("provision_id", snapshot.alias("harvest"))
        .unionByName(review_statuses, allowMissingColumns=True)
        .groupBy("provision_id")
        .agg(
            F.max("harvest").alias("latest"),
            F.count_if("open").alias("undecided_reviews"),
            F.count_if(~F.col("open")).alias("verdicts"),
        )
        .select(
            *(
                "provision_id",
                "latest.act_id",
                "latest.retrieved_at",
                "latest.flag_count",
            ),
            "undecided_reviews",
            ((F.col("latest.flag_count") > 0) & (F.col("verdicts") == 0)).alias(
                "waiting"
            ),
        )
    )
