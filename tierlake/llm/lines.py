"""Remove boilerplate lines shared by many documents, such as menus, footers and notices.

Lines are shuffled as 128-bit hashes. Only the positions to drop are joined back to each document,
which is then rebuilt in place, so individual lines of text are never shuffled. Document counts for
very common lines use partial aggregation, and the join on those lines is salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
)

from tierlake.functions.text import ascii_lower
from tierlake.llm.documents import VERSION_KEYS, select_with_version, join_findings
from tierlake.llm.expressions import WHITESPACE, let, split_into_lines
from tierlake.llm.salting import group_size, salted_lookup_join, add_salt_counts
from tierlake.scratch import materialize, materialized_briefly


def _line_hash(trimmed_line: Column) -> Column:
    # `lower` matches `ascii_lower` on ASCII input and is much faster.
    is_ascii = octet_length(trimmed_line) == length(trimmed_line)
    return unhex(
        md5(when(is_ascii, lower(trimmed_line)).otherwise(ascii_lower(trimmed_line)))
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    hashed_lines = (
        select_with_version(docs, col("text"))
        .select(
            *VERSION_KEYS,
            posexplode(split_into_lines(col("text"))).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
        .select(*VERSION_KEYS, "position", _line_hash(col("line")).alias("line_hash"))
    )
    with materialized_briefly(hashed_lines) as lines:
        n_documents = count_distinct("doc_id").alias("n_documents")
        common_lines = add_salt_counts(
            lines.groupBy("line_hash")
            .agg(group_size(), n_documents, F.max("doc_id").alias("keeper"))
            .filter(col("n_documents") >= min_documents)
        )
        return materialize(
            salted_lookup_join(lines, common_lines, ["line_hash"], "inner")
            .filter(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy(*VERSION_KEYS)
            .agg(collect_set("position").alias("dropped"))
        )


def _deduplicate_lines(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return each `doc` struct with its deduplicated text, plus `n_lines` and `n_dropped`."""

    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    text = col("doc.text")
    new_text = when(col("dropped").isNull(), text).otherwise(
        let(split_into_lines(text), rebuild_text)
    )
    positions_to_drop = _find_positions_to_drop(docs, min_documents, min_length)
    return join_findings(docs, positions_to_drop, struct("*").alias("doc")).select(
        col("doc").withField("text", new_text).alias("doc"),
        coalesce(array_size(split_into_lines(text)), lit(1))
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from each document's text, preserving all other columns.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line with
    at least `min_length` code points that appears in at least `min_documents` documents is dropped
    from all of them except the one with the largest `doc_id`. Other lines keep their content and
    order.

    Null and empty texts are unchanged, and a text that loses all its lines becomes empty. Rows with
    the same id count as one document and are all returned. Rows with a null id do not count toward
    `min_documents`, but common lines are still removed from them. There are no restrictions on text
    length or on the names of other columns. Empty input produces empty output.
    """
    return _deduplicate_lines(docs, min_documents, min_length).select("doc.*")


def line_dedup_report(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Return `doc_id` and `text` from `drop_common_lines`, plus `n_lines` and `n_dropped`.

    `n_lines` is the line count before deduplication. A null or empty text counts as one line.
    """
    deduplicated = _deduplicate_lines(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    return deduplicated.select("doc.*", "n_lines", "n_dropped")
