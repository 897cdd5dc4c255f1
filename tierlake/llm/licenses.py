"""License detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A passage is any run of consecutive sentences, where a line break also ends a sentence. Lines,
paragraphs, runs of either and the whole text are thus passages, and all are matched to templates.

Lossless pruning skips most of that work. To reach a coefficient of t, a passage must contain
t / (2 - t) of a template's bigrams, and hence at least one from any subset larger than the
remainder (prefix filtering). The same holds for the enclosing text. The prefix uses the longest
bigrams because they are the rarest in ordinary prose. A text that passes the filter is scanned once
for that template, and a run is pruned as soon as it has too many non-template bigrams to match.

Templates are broadcast, so texts are compared map-side and only matches are shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tierlake.llm.documents import (
    VERSION_KEYS,
    literal_table,
    select_with_version,
    join_findings,
)
from tierlake.llm.expressions import let, tokens_of
from tierlake.llm.license_templates import TEMPLATES, LicenseTemplate

# Maximum template text to broadcast per pass over the documents. The full SPDX list fits in one.
CHARACTERS_PER_PASS = 16 << 20

# A dot inside a version number does not end a sentence. A pipe separates footer items.
_SENTENCE_BREAK = r"[.!?|]\s|\n"

# Runs are identified by token position and count their distinct bigrams (`size`) and how many of
# those are also in the template (`shared`).
_OPEN_RUNS_SCHEMA = "array<struct<start: int, size: int, shared: int>>"
_MATCHES_SCHEMA = "array<struct<start: int, end: int, shared: int, dice: double>>"


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _distinct_bigrams(
    text: Column, encode=lambda first, second: xxhash64(first, second)
) -> Column:
    def build_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return transform(
            next_tokens, lambda second, index: encode(tokens[index], second)
        )

    return array_distinct(let(tokens_of(text), build_bigrams))


def _bigram_occurrences(tokens: Column) -> Column:
    """Return one struct for the bigram ending at each token `position`.

    `earlier` is the position of its previous occurrence (0 if none), and `is_shared` is whether the
    template contains it.
    """

    def bigram_ending_at(token: Column, position: Column) -> Column:
        return _named_struct(
            bigram=xxhash64(get(tokens, position - 1), token), position=position
        )

    def annotate_and_sort(sorted_bigrams: Column) -> Column:
        def annotate(current: Column, index: Column) -> Column:
            previous = get(sorted_bigrams, index - 1)
            previous_position = when(
                previous.bigram == current.bigram, previous.position
            ).otherwise(0)
            is_shared = array_contains("expected", current.bigram)
            return _named_struct(
                position=current.position,
                earlier=previous_position,
                is_shared=is_shared,
            )

        return sort_array(transform(sorted_bigrams, annotate))

    return let(sort_array(transform(tokens, bigram_ending_at)), annotate_and_sort)


def _extend_runs(runs: Column, added: Column) -> Column:
    """Extend each run with the `added` bigram occurrences and prune those that can no longer match."""

    def extend(run: Column) -> Column:
        def update_counts(new_bigrams: Column) -> Column:
            shared = F.size(F.filter(new_bigrams, lambda bigram: bigram.is_shared))
            return _named_struct(
                start=run.start,
                size=run.size + F.size(new_bigrams),
                shared=run.shared + shared,
            )

        def is_new(bigram: Column) -> Column:
            return (bigram.earlier <= run.start) & (run.start < bigram.position)

        return let(F.filter(added, is_new), update_counts)

    def prune(extended_runs: Column) -> Column:
        def should_keep(run: Column, index: Column) -> Column:
            # Nested runs of equal size have the same bigrams, so only the shortest is kept.
            is_redundant = get(extended_runs, index + 1).size.eqNullSafe(run.size)
            return ~is_redundant & (
                run.size - run.shared <= col("largest") - F.size("expected")
            )

        return F.filter(extended_runs, should_keep)

    return let(transform(runs, extend), prune)


def _find_matching_passages(sentences: Column, threshold: float) -> Column:
    """Return the runs of tokenized sentences that meet the threshold against the `expected` bigrams."""

    def dice(run: Column) -> Column:
        return 2 * run.shared / (run.size + F.size("expected"))

    def scan_sentences(occurrences: Column) -> Column:
        def process_sentence(state: Column, sentence: Column) -> Column:
            end = state.end + F.size(sentence)

            def to_match(run: Column) -> Column:
                return _named_struct(
                    start=run.start, end=end, shared=run.shared, dice=dice(run)
                )

            def next_state(runs: Column) -> Column:
                matching_runs = F.filter(runs, lambda run: dice(run) >= threshold)
                appended = concat(state.found, transform(matching_runs, to_match))
                matches = when(F.size(matching_runs) > 0, appended).otherwise(
                    state.found
                )
                return _named_struct(end=end, runs=runs, found=matches)

            new_run = array(_named_struct(start=state.end, size=lit(0), shared=lit(0)))
            added = F.slice(occurrences, state.end + 1, F.size(sentence))
            return let(
                let(added, partial(_extend_runs, concat(state.runs, new_run))),
                next_state,
            )

        runs = array().cast(_OPEN_RUNS_SCHEMA)
        matches = array().cast(_MATCHES_SCHEMA)
        initial_state = _named_struct(end=lit(0), runs=runs, found=matches)
        return aggregate(
            sentences, initial_state, process_sentence, lambda state: state.found
        )

    return let(let(flatten(sentences), _bigram_occurrences), scan_sentences)


def _batch_templates(
    templates: Sequence[LicenseTemplate],
) -> list[list[LicenseTemplate]]:
    """Split the templates into one batch per pass. An oversized template gets its own batch."""
    batches, batch_size = [[]], 0
    for template in templates:
        if batches[-1] and batch_size + len(template.text) > CHARACTERS_PER_PASS:
            batches.append([])
            batch_size = 0
        batches[-1].append(template)
        batch_size += len(template.text)
    return batches


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: Fraction
) -> DataFrame:
    """Return each template's bigrams, passage size bounds and prefix-filter bigrams (`look_for`)."""

    def encode_with_length(first: Column, second: Column) -> Column:
        length = F.length(first) + F.length(second)
        return struct(length.alias("length"), xxhash64(first, second).alias("hash"))

    rows = [
        {"template": template_id} | template._asdict()
        for template_id, template in enumerate(templates)
    ]
    longest_first = sort_array(
        _distinct_bigrams(col("text"), encode_with_length), asc=False
    )["hash"]
    min_overlap_ratio = threshold / (2 - threshold)
    size = F.size("expected").cast("long")
    return (
        literal_table(spark, rows, "template int, license string, text string")
        .select("template", "license", longest_first.alias("expected"))
        .withColumn(
            "smallest",
            ceil(size * min_overlap_ratio.numerator / min_overlap_ratio.denominator),
        )
        .withColumn(
            "largest",
            floor(size * min_overlap_ratio.denominator / min_overlap_ratio.numerator),
        )
        .withColumn(
            "look_for", F.slice("expected", 1, (size - col("smallest") + 1).cast("int"))
        )
    )


def _find_template_matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return one row per passage and template whose Dice coefficient meets the threshold."""
    template_table = _build_template_table(
        docs.sparkSession, templates, Fraction(str(threshold))
    )
    prefix_index = template_table.select(
        "template", explode("look_for").alias("bigram")
    )
    if sum(len(template.text) for template in templates) <= CHARACTERS_PER_PASS:
        prefix_index = broadcast(prefix_index)
        template_table = broadcast(template_table)
    text = col("text")
    is_first_hit = col("bigram") == get(array_intersect("bigrams", "look_for"), 0)
    has_min_overlap = F.size(array_intersect("bigrams", "expected")) >= col("smallest")
    segments = transform(split(text, _SENTENCE_BREAK), tokens_of)
    sentences = F.filter(segments, lambda tokens: F.size(tokens) > 0)
    passages = let(sentences, partial(_find_matching_passages, threshold=threshold))
    return (
        select_with_version(docs, text, _distinct_bigrams(text).alias("bigrams"))
        .withColumn("bigram", explode_outer("bigrams"))
        .join(prefix_index, "bigram")
        .join(template_table, "template")
        .filter(is_first_hit & has_min_overlap)
        .select(*VERSION_KEYS, "license", inline(passages))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return each passage's `best` match, unless a higher-ranked overlapping match subsumes it."""

    def append_unless_subsumed(acc: Column, candidate: Column) -> Column:
        def subsumes(other: Column) -> Column:
            return (
                (other.start < candidate.end)
                & (candidate.start < other.end)
                & (other.shared >= candidate.shared)
            )

        return when(exists(acc, subsumes), acc).otherwise(concat(acc, array(candidate)))

    rank = -col("dice")
    length = col("end") - col("start")
    sort_keys = [
        rank.alias("rank"),
        "license",
        length.alias("length"),
        "start",
        "end",
        "shared",
    ]
    doc_window = Window.partitionBy(*VERSION_KEYS).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    selected = aggregate("rivals", F.slice("rivals", 1, 1), append_unless_subsumed)
    return (
        matches.groupBy(*VERSION_KEYS, "start", "end")
        .agg(F.min(struct(*sort_keys)).alias("best"))
        .withColumn("follows_gap", max_previous_end <= col("start"))
        .withColumn("stretch", count_if("follows_gap").over(doc_window))
        .groupBy(*VERSION_KEYS, "stretch")
        .agg(sort_array(collect_list("best")).alias("rivals"))
        .select(*VERSION_KEYS, explode(selected).alias("best"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's `doc_id` and `licenses`, as structs of `license` and `dice`, best first.

    Each passage is assigned its most similar license, provided the Dice coefficient is at least the
    threshold. Ties go to the identifier that sorts first. Passages are selected greedily by score,
    and one is dropped if it overlaps a selected passage that shares at least as many bigrams with
    its template. This prevents part of one license from being reported as a related license.

    Case, punctuation and comment markers are ignored. Null and empty texts have no license, and
    texts are never truncated. Returns one row per input row, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces empty output.
    """
    batch_matches = (
        _find_template_matches(docs, batch, threshold)
        for batch in _batch_templates(templates)
    )
    findings = (
        _select_best_matches(reduce(DataFrame.union, batch_matches))
        .groupBy(*VERSION_KEYS, "best.license")
        .agg(F.min("best").alias("best"))
        .groupBy(*VERSION_KEYS)
        .agg(sort_array(collect_list("best")).alias("found"))
    )
    licenses = transform(
        "found",
        lambda best: struct(best.license.alias("license"), (-best.rank).alias("dice")),
    )
    return join_findings(docs, findings).select(
        "doc_id", coalesce(licenses, array()).alias("licenses")
    )
