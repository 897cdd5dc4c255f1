"""Rule-based URL filtering, with a gradient-boosted tree fallback when no rule matches.

The model uses only lexical URL features (Ma et al., "Beyond blacklists", 2009), so pages can be
classified before they are fetched. Features are built-in expressions and the model uses Spark ML.
"""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    when,
)

from tierlake.functions.text import ascii_lower
from tierlake.llm.documents import bounded_sample
from tierlake.llm.expressions import count_characters, safe_ratio
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.scratch import materialize

MAX_EXAMPLES = 100_000
TRAINING_TASKS = 4

# Pseudo-count that smooths each suffix's block rate towards the overall block rate.
SUFFIX_SMOOTHING = 20


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if the URL has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*+([^?#]*)", 1)


def _parse_urls(df: DataFrame, *extra_columns: Column) -> DataFrame:
    url = coalesce("url", lit(""))
    parsed_df = df.select(
        *extra_columns,
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return parsed_df.withColumn("suffix", substring_index("host", ".", -1))


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's characters, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_term)


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions derived only from `url`, `host`, `path` and `suffix`."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_characters(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": count_characters(host, r"\-"),
        "url_digit_ratio": safe_ratio(count_characters(url, "0-9"), length(url)),
        "host_digit_ratio": safe_ratio(count_characters(host, "0-9"), length(host)),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "escapes": count_characters(url, "%"),
        "suffix_length": length("suffix"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*+)\z", 1)),
    }


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier with per-suffix label statistics and the overall block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    def with_features(self, parsed_df: DataFrame) -> DataFrame:
        url_count, blocked_count = (
            coalesce(name, lit(0)) for name in ("suffix_urls", "suffix_blocked")
        )
        smoothed_rate = (blocked_count + SUFFIX_SMOOTHING * self.blocked_share) / (
            url_count + SUFFIX_SMOOTHING
        )
        feature_array = array(
            *lexical_features().values(), url_count, smoothed_rate
        ).cast("array<double>")
        enriched_df = lookup_join(parsed_df, self.suffixes, ["suffix"])
        return enriched_df.withColumn("features", array_to_vector(feature_array))

    def with_scores(self, parsed_df: DataFrame) -> DataFrame:
        if self.trees is None:
            return parsed_df.withColumn("score", lit(self.blocked_share))
        predictions = self.trees.transform(self.with_features(parsed_df))
        return predictions.withColumn("score", vector_to_array(col("probability"))[1])


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on rows with a `url` and a `blocked` label.

    Suffix statistics cover all rows, and the trees are fitted on at most `max_examples` distinct
    URLs. Rows with a null are ignored, and a URL with conflicting labels counts as blocked. If
    there is only one class, every URL gets that label as its score; with no labels, it gets 0.
    """
    valid_df = labelled_df.select("url", col("blocked").cast("double")).dropna()
    labels = valid_df.groupBy("url").agg(F.max("blocked").alias("label"))
    examples = materialize(_parse_urls(labels, col("label")))
    suffix_aggs = [
        count("*").alias("suffix_urls"),
        F.sum("label").alias("suffix_blocked"),
    ]
    suffix_stats = broadcast_if_small(
        materialize(examples.groupBy("suffix").agg(*suffix_aggs))
    )
    block_rate = examples.agg(coalesce(avg("label"), lit(0.0))).first()[0]
    baseline_model = UrlModel(None, suffix_stats, block_rate)
    if block_rate in (0, 1):
        return baseline_model

    sampled_df = bounded_sample(examples, "url", max_examples).repartition(
        TRAINING_TASKS, "url"
    )
    sorted_df = baseline_model.with_features(sampled_df).sortWithinPartitions("url")
    training_df = materialize(sorted_df.select("features", "label")).coalesce(
        TRAINING_TASKS
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(classifier.fit(training_df), suffix_stats, block_rate)


def _with_best_rule(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `best` matching rule, using one lookup join per distinct domain depth in `rules`."""
    host = ascii_lower("host")
    path = col("path")
    verdict = col("verdict")
    rule_struct = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        verdict,
        path,
        concat(host, path).alias("rule"),
    )
    rules_by_host = materialize(
        rules.select("host", "path", "verdict")
        .dropna()
        .groupBy(host.alias("domain"))
        .agg(collect_set(rule_struct).alias("entries"))
    )
    domain_depth = count_characters(col("domain"), ".") + 1
    result_df = parsed_df.withColumn(
        "best", lit(None).cast(rules_by_host.schema[1].dataType.elementType)
    )
    for (depth,) in sorted(rules_by_host.select(domain_depth).distinct().collect()):
        keyed_df = result_df.withColumn("domain", substring_index("host", ".", -depth))
        matching_rules = F.filter("entries", lambda rule: path.startswith(rule.path))
        result_df = (
            lookup_join(
                keyed_df,
                broadcast_if_small(rules_by_host.filter(domain_depth == depth)),
                ["domain"],
            )
            .withColumn("best", greatest("best", array_max(matching_rules)))
            .drop("domain", "entries")
        )
    return result_df


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's `url`; return `page_id`, `host`, `path`, `rule`, `verdict` and `score`.

    A rule has a `host`, a `path` and a `verdict` (`allow` or `block`). It matches URLs on that host
    or its subdomains whose path starts with the rule's path. The longest rule takes precedence,
    with ties broken by the longer host and then by `block`. Rules with a null are ignored. If no
    rule matches, `rule` is null and the page is blocked when its score is at least the threshold.

    A URL that is null or lacks `://` has an empty host and path and is still scored. URL length is
    not limited. Each input row produces one output row, including duplicates and rows with a null
    id. Other columns are ignored, and either input may be empty.
    """
    scored_df = model.with_scores(
        _with_best_rule(_parse_urls(pages, col("page_id")), rules)
    )
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    verdict = coalesce("best.verdict", model_verdict).alias("verdict")
    return scored_df.select("page_id", "host", "path", "best.rule", verdict, "score")
