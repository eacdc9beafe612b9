"""Small synthetic test corpora and pure-Python reference implementations."""

import itertools
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names of the operators' output and internal columns, plus some that need quoting.
COLLIDING_COLUMNS = (
    "slab bucket added row size rows document position score n_words token_ids later_id leaf"
    " verdict _0 _2 _spare0 a.b"
).split() + ["odd `name`"]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def generate_text(seed: int, length: int) -> str:
    """Generate `length` random words, every fourth a stop word. Each seed gives a distinct text."""
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in itertools.count()
    )
    stop_words = ("the", "a", "is", "of", "and")
    return " ".join(
        next(rare_words) if i % 4 else rng.choice(stop_words) for i in range(length)
    )


def apply_random_edits(text: str, rng: random.Random, edit_count: int) -> str:
    """Randomly replace, insert or delete words in a text."""
    tokens = text.split()
    for _ in range(edit_count):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = rng.sample("xyz", rng.randint(0, 1))
    return " ".join(tokens)


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts of widely varying similarity by chaining small edits to a few base texts."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed * 100 + i, length)
        for i, length in enumerate((6, 12, 40, 60, 150))
    ]
    while len(texts) < count:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.choice([0, 1, 1, 2, 4]))
        )
    rng.shuffle(texts)
    return texts


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return make_df(spark, DOCUMENT_SCHEMA, records).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_other_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in {*COLLIDING_COLUMNS} - {*replaced_columns}
    )


def brute_force_clusters(sets: dict[int, set], threshold_percent: int) -> list[tuple]:
    """Find the connected components of the Jaccard similarity graph by comparing all pairs.

    Return (id, set size, smallest id in the component, degree) for each id.
    """
    neighbors = {
        doc_id: [
            other_id
            for other_id, other_set in sets.items()
            if doc_set
            and other_id != doc_id
            and 100 * len(doc_set & other_set)
            >= threshold_percent * len(doc_set | other_set)
        ]
        for doc_id, doc_set in sets.items()
    }
    roots = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in sets
    ]
