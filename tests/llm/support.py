"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = """
address bigrams blob component_id copy doc dropped features findings host item_id line n_lines
own_doc_id path position prefix score seed slot text_hash token_ids tokens value verdict
""".split()


def random_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioklmnst")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(lit(name).alias(name) for name in names))


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create edge-case rows from a text that triggers an operator, with conflicting column names.

    Id 1 has null text and id 2 has empty text. Id 3 is a duplicated row containing `text`. Id 4 is
    very long and ends with `text` on its own line. One more row has `text` and a null id.
    """
    long_text = f"{random_text(60_000, seed=4)}\n{text}"
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, long_text), (None, text)]
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def expected_edge_case_results(without_text, with_text) -> list[tuple]:
    """Return the expected (doc_id, result) pair for each row of `make_edge_case_documents`."""
    return [
        (1, without_text),
        (2, without_text),
        *((doc_id, with_text) for doc_id in (3, 3, 4, None)),
    ]


def assert_no_python_in_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))
