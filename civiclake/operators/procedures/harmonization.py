"""Map local variants of a procedure name to a single harmonized name.

Names usually follow the pattern "action - subject", but may be reversed, misspelled or suffixed with
a location. Most variation is in the action: "Cessazione dell'attività" and "Chiusura" share no tokens,
but authorities classify them the same way. Two variants are therefore merged if they have the
same subject and their actions have the same majority procedure type and life event, unless

- only one of the actions is a reversal (such as a closure or revocation), or
- the same authorities offer both, which indicates distinct procedures rather than synonyms.

Variants without such evidence are merged only if they have the same content words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName, named_struct
from civiclake.functions.numbers import safe_ratio
from civiclake.functions.text import canonical_name, clean_code, clean_lower
from civiclake.operators.common.similarity import find_similar_pairs
from civiclake.operators.common.skew import latest_per_key, adaptive_lookup
from civiclake.operators.procedures.cleaning import standardize_procedures
from civiclake.storage import checkpoint

# Italian articles, prepositions and conjunctions, without accents or apostrophes.
STOP_WORDS = (
    "il lo la i gli le l un uno una di d del dello della dei degli delle dell a ad al allo alla ai "
    "agli alle all da dal dalla dall in nel nella nell con su sul sulla sull per e ed o"
).split()

# Stems of reversal actions, which end, reduce or revoke what another action starts or grants.
REVERSAL_STEMS = (
    "cessa chius riduz restring diminu sosp interru rimoz smont disinst dismiss demoli cancell "
    "revoc rinunc annull disattiv recess"
).split()

# A correction must be at least this many times as frequent as the suspected typo.
TYPO_FREQUENCY_RATIO = 3
# An action stays separate if at least this share of its listings co-occur with a similar action.
MIN_COOCCURRENCE_SHARE = 0.25

_NAME = "procedure_name_standardized"
_CONTEXT_COLUMNS = (
    "procedure_type",
    "life_event",
    "authority_code",
    "territorial_code",
)

# These patterns apply to space-joined tokens, where "|" represents any separator.
_PREFIX = r"\A(?:pratica|procedimento|procedura) \| "
_PLACE = (
    r" \| (?:zona|municipio|(?:comune|sportello|ufficio) d[ie]\w*) [^|]*(?:\| ?)?\z"
)
_SEPARATOR = r" (?:\||in materia di) "
_LETTER_AS_LABEL = r"(?<=\b(?:categoria|classe|tipo|fascia) )\p{L}\b|\b\p{L}(?= \||\z)"


def _tokenize(name: ColumnOrName) -> Column:
    """Split a name into lowercase tokens without accents or acronym dots. Separators become "|"."""
    text = F.translate(clean_lower(name), "àèéìòù", "aeeiou")
    text = F.regexp_replace(text, r"(?<=\b\p{L})\.(?=\p{L}\b)", "")
    text = F.regexp_replace(text, r"(?: ?[:,;()]| [-–—](?= ))+", " | ")
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|\|"), 0)


def _extract_content_words(text: Column) -> Column:
    """Remove stop words and sort the rest, keeping single-letter labels as in "categoria A"."""
    words = F.split(F.regexp_replace(text, _LETTER_AS_LABEL, "#$0"), " ")
    return F.array_join(
        F.sort_array(F.array_except(words, F.lit(["", "|", *STOP_WORDS]))), " "
    )


def _select_most_frequent(
    df: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Return each key's most frequent value, its count (`votes`) and the total (`all_votes`)."""
    counts_df = df.groupBy(key_column, value_column).agg(F.sum("count").alias("votes"))
    order_by = ["votes", -F.length(value_column), value_column]
    return checkpoint(
        latest_per_key(counts_df, [key_column], order_by, all_votes=F.sum("votes"))
    )


def _find_typo_corrections(words_df: DataFrame) -> DataFrame:
    """Map each `word` with one insertion, deletion or adjacent transposition to its `intended` word.

    Substitutions are excluded because they often produce another valid word ("fieno" vs "freno").
    """
    word_counts_df = checkpoint(
        words_df.where(F.col("word").rlike(r"\A\p{L}{4,}\z"))
        .groupBy("word")
        .sum("count")
    )
    pairs_df = find_similar_pairs(
        word_counts_df.withColumn("all", F.lit(0)), "all", "word"
    )
    for side in ("a", "b"):
        side_counts_df = word_counts_df.toDF(f"text_{side}", f"count_{side}")
        pairs_df = adaptive_lookup(
            pairs_df, side_counts_df, [f"text_{side}"], ["text_a", "text_b"]
        )
    sides = [
        named_struct(count=f"count_{side}", word=f"text_{side}") for side in ("a", "b")
    ]
    rare = F.least(*sides)
    frequent = F.greatest(*sides)
    letters = [F.split(side.word, "") for side in sides]
    is_transposition = F.sort_array(letters[0]) == F.sort_array(letters[1])
    is_insert_or_delete = (F.col("distance") == 1) & (
        F.length("text_a") != F.length("text_b")
    )
    typos_df = pairs_df.where(
        (is_transposition | is_insert_or_delete)
        & (frequent["count"] >= TYPO_FREQUENCY_RATIO * rare["count"])
    )
    candidates_df = typos_df.select(rare.word, frequent.word, frequent["count"]).toDF(
        "word", "intended", "count"
    )
    return _select_most_frequent(candidates_df, "word", "intended").select(
        "word", "intended"
    )


def _parse_names(listings_df: DataFrame) -> DataFrame:
    """Parse each `tokens` array into content `words` and, if present, `action` and `subject`."""
    variants_df = listings_df.groupBy("tokens").agg(F.sum("count").alias("count"))
    words_df = variants_df.select("*", F.posexplode("tokens").alias("place", "word"))
    corrected_tokens = F.collect_list(
        F.struct("place", F.coalesce("intended", "word").alias("word"))
    )
    corrected_text = F.array_join(F.sort_array(corrected_tokens).word, " ")
    text = F.regexp_replace(corrected_text, f"{_PREFIX}|{_PLACE}", "")
    parts = F.transform(F.split("text", _SEPARATOR, 2), _extract_content_words)
    parsed_df = checkpoint(
        adaptive_lookup(
            words_df, _find_typo_corrections(words_df), ["word"], ["tokens"]
        )
        .groupBy("tokens", "count")
        .agg(text.alias("text"))
        .withColumns(
            {
                "words": _extract_content_words(F.col("text")),
                "parts": F.array_remove(parts, ""),
            }
        )
    )

    # In a two-part name, the action is the part that usually comes first across all names.
    parts_df = parsed_df.where(F.size("parts") == 2).select("*", F.posexplode("parts"))
    leading_share = F.sum(F.col("count") * (1 - F.col("pos"))) / F.sum("count")
    leading_shares_df = checkpoint(
        parts_df.groupBy("col").agg(leading_share.alias("lead"))
    )
    precedence = F.struct(F.col("lead") >= 0.5, -F.col("pos"))
    roles_df = (
        adaptive_lookup(parts_df, leading_shares_df, ["col"], ["tokens"])
        .groupBy("tokens")
        .agg(F.max_by("col", precedence), F.min_by("col", precedence))
        .toDF("tokens", "action", "subject")
    )
    return checkpoint(
        parsed_df.select("tokens", "words").join(roles_df, "tokens", "left")
    )


def _group_synonymous_actions(listings_df: DataFrame) -> DataFrame:
    """Assign a shared `meaning` key to synonymous actions, omitting those that do not qualify."""
    is_reversal = F.col("action").rlike(rf"\b(?:{'|'.join(REVERSAL_STEMS)})")
    classified_df = (
        _select_most_frequent(
            listings_df.dropna(subset=["action", "filing"]), "action", "filing"
        )
        .where(2 * F.col("votes") > F.col("all_votes"))
        .select("action", F.concat_ws("|", "filing", is_reversal).alias("meaning"))
    )
    group_keys = ["body", "subject", "meaning"]
    authority_actions_df = adaptive_lookup(
        listings_df.dropna(subset="body"), classified_df, ["action"], ["body"], "inner"
    )
    authority_actions_df = authority_actions_df.select(*group_keys, "action").distinct()
    cooccurring_actions_df = (
        authority_actions_df.join(
            authority_actions_df.groupBy(*group_keys).count(), group_keys
        )
        .groupBy("action")
        .agg(F.avg((F.col("count") > 1).cast("int")).alias("share"))
        .where(F.col("share") >= MIN_COOCCURRENCE_SHARE)
    )
    return checkpoint(classified_df.join(cooccurring_actions_df, "action", "left_anti"))


def _group_procedure_names(procedures_df: DataFrame) -> DataFrame:
    """Return the `group` and `count` of each canonical name in the cleaned procedures."""
    listings_df = checkpoint(
        procedures_df.select(
            _NAME,
            _tokenize("procedure_name_original").alias("tokens"),
            F.concat("procedure_type", F.lit("|"), "life_event").alias("filing"),
            F.coalesce("authority_code", "territorial_code").alias("body"),
        )
        .groupBy(_NAME, "tokens", "filing", "body")
        .count()
    )
    parsed_df = checkpoint(
        adaptive_lookup(
            listings_df, _parse_names(listings_df), ["tokens"], [_NAME, "body"]
        )
    )
    classified_df = adaptive_lookup(
        parsed_df,
        _group_synonymous_actions(parsed_df),
        ["action"],
        [_NAME, "body"],
        "inner",
    )
    # A name without a separator inherits the group of two-part names with the same content words.
    group_lookup_df = _select_most_frequent(
        classified_df.withColumn("sense", F.concat_ws("|", "meaning", "subject")),
        "words",
        "sense",
    )
    group_key = F.coalesce("sense", F.nullif("words", F.lit("")), _NAME)
    grouped_df = adaptive_lookup(
        parsed_df, group_lookup_df, ["words"], [_NAME, "body"]
    ).withColumn("group", group_key)
    return _select_most_frequent(grouped_df, _NAME, "group").select(
        _NAME, "group", F.col("all_votes").alias("count")
    )


def harmonize_names(raw_df: DataFrame) -> DataFrame:
    """Map each canonical name to its group's most frequent name, with territory counts for both."""
    procedures_df = standardize_procedures(
        raw_df, _NAME, "procedure_name_original", *_CONTEXT_COLUMNS
    )
    procedures_df = checkpoint(procedures_df.where(F.col(_NAME) != ""))
    name_groups_df = _group_procedure_names(procedures_df)
    territories_df = procedures_df.select(_NAME, "territorial_code").distinct()
    territories_df = adaptive_lookup(
        territories_df, name_groups_df, [_NAME], ["territorial_code"]
    )
    territory_count = F.count_distinct("territorial_code").alias("territory_count")
    group_summary = named_struct(name=_NAME, size="all_votes", reach="territory_count")
    group_stats_df = checkpoint(
        _select_most_frequent(name_groups_df, "group", _NAME)
        .join(territories_df.groupBy("group").agg(territory_count), "group")
        .select("group", group_summary.alias("whole"))
    )
    name_stats_df = territories_df.groupBy(_NAME, "group", "count").agg(territory_count)
    return adaptive_lookup(name_stats_df, group_stats_df, ["group"], [_NAME]).select(
        _NAME,
        F.col("whole.name").alias("harmonized_name"),
        F.col("count").alias("procedure_count"),
        "territory_count",
        F.col("whole.size").alias("harmonized_procedure_count"),
        F.col("whole.reach").alias("harmonized_territory_count"),
    )


def evaluate_name_grouping(variants_df: DataFrame) -> DataFrame:
    """Compute B-cubed precision and recall of the grouping against held-out `filed_under` labels.

    For each labeled listing, `recall` is the share of listings with the same label that are in
    its group, and `precision` is the share of labeled listings in its group that have the same
    label. Both are averaged per label. False merges lower precision.
    """
    cleaners = zip(_CONTEXT_COLUMNS, (clean_lower, clean_lower, clean_code, clean_code))
    cleaned_df = variants_df.withColumns(
        {name: clean(name) for name, clean in cleaners}
    )
    standardized_df = cleaned_df.withColumn(
        _NAME, canonical_name("procedure_name_original")
    )
    listings_df = checkpoint(standardized_df.where(F.col(_NAME) != ""))
    labeled_df = listings_df.dropna(subset="filed_under")
    grouped_df = adaptive_lookup(
        labeled_df,
        _group_procedure_names(listings_df).drop("count"),
        [_NAME],
        ["wording_id"],
    )
    contingency_df = checkpoint(grouped_df.groupBy("filed_under", "group").count())
    group_sizes_df = contingency_df.groupBy("group").agg(
        F.sum("count").alias("group_size")
    )
    matching_pairs = F.pow("count", 2)
    listing_count = F.sum("count")
    return (
        adaptive_lookup(contingency_df, group_sizes_df, ["group"], ["filed_under"])
        .groupBy("filed_under")
        .agg(
            listing_count.alias("listing_count"),
            F.count("*").alias("group_count"),
            safe_ratio(
                F.sum(matching_pairs / F.col("group_size")), listing_count
            ).alias("precision"),
            safe_ratio(F.sum(matching_pairs), F.pow(listing_count, 2)).alias("recall"),
        )
    )
