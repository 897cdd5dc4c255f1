"""Threshold-based text quality checks, compiled into one projection of built-in functions.

The metrics and most thresholds follow Rae et al., "Scaling language models", 2021, appendix A.1.
No shuffle is required, and a text of n words takes O(n log n) time.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tierlake.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    let,
    split_into_lines,
    safe_ratio,
    split_into_words,
)


class Threshold(NamedTuple):
    """Inclusive lower and upper bounds for a count or ratio. `None` means unbounded."""

    measure: str
    lowest: float | None
    highest: float | None


# Reject texts that are too short or highly repetitive.
BASE_THRESHOLDS = (
    Threshold("n_words", 50, None),
    Threshold("repeat_word_share", None, 0.5),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", 3, 10),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("letter_share", 0.6, None),
    Threshold("capital_share", None, 0.4),
    Threshold("stop_word_share", 0.05, None),
    Threshold("dup_line_share", None, 0.3),
    Threshold("bullet_line_share", None, 0.9),
    Threshold("ellipsis_line_share", None, 0.3),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de des du en est et il la le les pas pour que qui sur un une
    con del el es las lo los no para por se su una y
    """.split())


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        def word_positions(entry: Column) -> Column:
            return array(entry.start, entry.start + 1, entry.start + 2)

        duplicates = F.filter(sorted_entries, is_duplicate)
        return size(array_distinct(flatten(transform(duplicates, word_positions))))

    def count_from_trigrams(trigrams: Column) -> Column:
        entries = transform(
            trigrams,
            lambda trigram, i: struct(trigram.alias("window"), i.alias("start")),
        )
        all_distinct = size(array_distinct(trigrams)) == size(trigrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(entries), count_covered_words)
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    trigrams = transform(
        start_words, lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2])
    )
    return let(trigrams, count_from_trigrams)


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_characters(text, "#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_letters": count_characters(text, r"\p{L}"),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_stop_words": _count_matching(words, lambda word: word.isin(stop_word_forms)),
        "n_lines": size(lines),
        "n_bullet_lines": _count_matching(
            lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": _count_matching(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _failed_checks(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    ratios = {
        name: safe_ratio(counts[numerator], counts[denominator])
        for name, (numerator, denominator) in RATIOS.items()
    }
    failures = []
    for metric, lower_bound, upper_bound in thresholds:
        value = ratios[metric] if metric in ratios else counts[metric]
        failures.append(
            when((value < lit(lower_bound)) | (value > lit(upper_bound)), metric)
        )
    return array_compact(array(*failures).cast("array<string>"))


def quality_verdict(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's counts, the names of `failed` checks, and a `kept` flag."""
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(
        split_into_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = struct(
        split_into_words(text).alias("words"), non_blank_lines.alias("lines")
    )
    counts = let(
        tokenized,
        lambda parts: _text_counts(text, parts.words, parts.lines, stop_words),
    )
    checked = let(
        counts,
        lambda metrics: metrics.withField(
            "failed", _failed_checks(metrics, thresholds)
        ),
    )
    return let(
        checked, lambda result: result.withField("kept", size(result.failed) == 0)
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's `doc_id` and the fields of its `quality_verdict`.

    Each threshold refers to a count or to a key of `RATIOS`, and its bounds are inclusive. Words
    are split on ASCII whitespace, and blank lines are ignored. All counts and ratios are 0 for null
    or empty text, and long texts are never truncated. Every input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    verdict = quality_verdict(col("text"), thresholds, stop_words)
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")
