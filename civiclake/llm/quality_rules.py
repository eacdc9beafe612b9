"""Text quality metrics and the heuristic filters that reject low-quality documents.

All are built-in Spark expressions over the full text, with null treated as empty. The rules follow
Rae et al., "Scaling language models" (2021), with thresholds relaxed for multilingual data.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName, evaluate_once, named_struct
from civiclake.llm.corpus import WORD, text_or_empty, split_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"

# A predicate on a non-null text column; true means the text is rejected.
Rule = Callable[[Column], Column]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _total_length(texts: Column) -> Column:
    return F.length(F.array_join(texts, "")).cast("bigint")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return _size(values) - _size(F.array_distinct(values))


def _count_words_in_repeated_windows(
    words: Column, width: int = REPEAT_WINDOW
) -> Column:
    """Count the words covered by any window of `width` words that occurs more than once.

    A hash check rules out most texts. Windows are compared exactly only if a hash is repeated.
    """

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width))
        )
        return F.aggregate(span_lengths, F.lit(0), lambda total, count: total + count)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            before = F.get(sorted_windows, index - 1)
            after = F.get(sorted_windows, index + 1)
            return (window["words"] == before["words"]) | (
                window["words"] == after["words"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_repeated_words(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda key, i: named_struct(
                key=key, words=F.slice(words, i + 1, width), start=i
            ),
        )
        exact_count = evaluate_once(
            evaluate_once(F.sort_array(windows), find_repeated_starts),
            count_covered_words,
        )
        return F.when(_count_duplicates(hashes) > 0, exact_count).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    return (
        F.when(F.size(words) > width, evaluate_once(hashes, count_repeated_words))
        .otherwise(0)
        .cast("bigint")
    )


def text_measures(text: ColumnOrName) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""
    text = text_or_empty(text)
    return evaluate_once(
        split_words(text),
        lambda words: named_struct(
            n_words=_size(words),
            word_chars=_total_length(words),
            n_symbols=_count(text, SYMBOL),
            n_dup_lines=evaluate_once(_non_blank_lines(text), _count_duplicates),
            n_repeat_words=_count_words_in_repeated_windows(words),
        ),
    )


def _is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Check whether a text fails `BASE_RULES`, using precomputed metrics."""
    return (n_words < MIN_WORDS) | _is_repetitive(n_repeat_words, n_words)


def too_few_words(text: Column) -> Column:
    """Flag texts with fewer than `MIN_WORDS` words. The regex stops once it reaches the minimum."""
    return ~text.rlike(rf"\A(?:[\x20\x09-\x0D]*+{WORD}+){{{MIN_WORDS}}}")


def repeated_passages(text: Column) -> Column:
    """Flag texts where repeated windows cover more than `MAX_REPEAT_PERCENT` of the words."""

    def is_repetitive(words: Column) -> Column:
        return _is_repetitive(_count_words_in_repeated_windows(words), _size(words))

    return evaluate_once(split_words(text), is_repetitive)


def _make_frequency_rule(pattern: str, percent_of_words: int) -> Rule:
    """Build a rule that flags texts whose `pattern` matches exceed a percentage of the word count."""

    def rule(text: Column) -> Column:
        limit = percent_of_words * _count(text, WORD)
        return evaluate_once(
            _count(text, pattern), lambda count: (count > 0) & (100 * count > limit)
        )

    return rule


def repeated_lines(text: Column) -> Column:
    """Flag texts where more than half of the characters are in duplicates of earlier lines."""

    def is_mostly_repeated(lines: Column) -> Column:
        return 2 * _total_length(F.array_distinct(lines)) < _total_length(lines)

    return evaluate_once(_non_blank_lines(text), is_mostly_repeated)


def odd_word_length(text: Column) -> Column:
    """Flag texts whose mean word length is below 2 or above 20 characters."""
    mean_length = evaluate_once(
        split_words(text),
        lambda words: F.try_divide(_total_length(words), _size(words)),
    )
    return evaluate_once(mean_length, lambda mean: ~mean.between(2, 20))


BASE_RULES: Mapping[str, Rule] = {
    "too_few_words": too_few_words,
    "repeated_passages": repeated_passages,
}
FORM_RULES: Mapping[str, Rule] = {
    "many_symbols": _make_frequency_rule(SYMBOL, 25),
    "many_exclamations": _make_frequency_rule(r"[!?]{2,}", 10),
    "many_capitals": _make_frequency_rule(r"\p{Lu}{3,}", 40),
    "broken_encoding": _make_frequency_rule("\ufffd", 10),
    "repeated_lines": repeated_lines,
    "odd_word_length": odd_word_length,
}
ALL_RULES: Mapping[str, Rule] = {**BASE_RULES, **FORM_RULES}
