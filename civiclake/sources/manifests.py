"""Parsing of the JSON sidecar manifests written after each download or freshness check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import evaluate_once
from civiclake.functions.json import (
    is_json_object,
    json_boolean,
    json_integer,
    json_string,
    read_json,
)
from civiclake.functions.text import clean_text
from civiclake.operators.common.columns import with_columns_evaluated_once

_TEXT_MEMBERS = ("retrieved_at", "checked_at", "sha256")
_OTHER_MEMBERS = ("downloaded", "content_length", "http_status")


def parse_manifests(
    sidecars: DataFrame, text_members: Sequence[str] = _TEXT_MEMBERS
) -> DataFrame:
    """Replace the JSON `body` column with a typed column for each member.

    Rows whose body is not exactly one JSON object are kept, with `is_object` false. Members that
    are missing or have the wrong JSON type are null.
    """
    schema = ", ".join(f"{name} variant" for name in (*text_members, *_OTHER_MEMBERS))
    members = F.when(is_json_object("body"), read_json("body", schema))
    return (
        with_columns_evaluated_once(sidecars, members=members)
        .withColumns(
            {
                "is_object": F.col("members").isNotNull(),
                **{
                    name: evaluate_once(
                        json_string(F.col(f"members.{name}")), clean_text
                    )
                    for name in text_members
                },
                "downloaded": json_boolean(F.col("members.downloaded")),
                "content_length": json_integer(F.col("members.content_length")),
                "http_status": json_integer(F.col("members.http_status")).try_cast(
                    "int"
                ),
            }
        )
        .drop("body", "members")
    )
