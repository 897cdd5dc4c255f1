"""Test line-level deduplication across documents."""

from tests.llm.support import make_documents, make_edge_case_documents
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    to_sorted_tuples,
)
from tierlake.llm import queries
from tierlake.llm.lines import line_dedup_report, drop_common_lines
from tierlake.llm.sql import TEXTS_WITHOUT_COMMON_LINES

FOOTER = "Exactly twenty signé"


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    texts = [
        f"a\n{FOOTER}\n\nb\n{FOOTER}\n",
        f" \tEXACTLY{FOOTER[7:]}\v\r",
        f"{FOOTER}\n{FOOTER}",
        f"{FOOTER.upper()}\n\xa0{FOOTER}",
        None,
    ]
    expected = [
        (0, "a\n\nb\n", 6, 2),
        (1, "", 1, 1),
        (2, texts[2], 2, 0),
        (3, texts[3], 2, 0),
        (4, None, 1, 0),
    ]
    assert_rows_equal(line_dedup_report(make_documents(spark, texts)), expected)


def test_keeps_short_and_infrequent_lines(spark):
    docs = make_documents(spark, [FOOTER[1:]] * 5 + [f"{FOOTER}\n{FOOTER}"] * 2)
    assert_rows_equal(drop_common_lines(docs), to_sorted_tuples(docs))


def test_rows_with_duplicate_ids_are_cleaned_independently(spark):
    rows = [(0, f"{FOOTER}\na"), (0, f"b\n{FOOTER}"), (1, FOOTER), (2, FOOTER)]
    cleaned_df = drop_common_lines(make_df(spark, "doc_id long, text string", rows))
    assert_rows_equal(cleaned_df, [(0, "a"), (0, "b"), (1, ""), (2, FOOTER)])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, FOOTER)
    assert_rows_equal(drop_common_lines(docs), to_sorted_tuples(docs))
    expected = [
        (doc_id, "" if text == FOOTER else text, *rest)
        for doc_id, text, *rest in to_sorted_tuples(docs)
    ]
    assert_rows_equal(drop_common_lines(docs, min_documents=2), expected)
    assert line_dedup_report(docs.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, exports):
    result_df = queries.common_lines_dropped(spark, exports)
    assert_matches_sql(result_df, TEXTS_WITHOUT_COMMON_LINES, exports)
