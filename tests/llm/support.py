"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two\twords\n",
    "no\u00a0break\u2003wide \u0085next \x1cfile \x00nul",
    "Ünïcödé 日本語 😀😀 e\u0301 ǅ İ\r\nsecond line\n\n",
    "it's <|endoftext|> they'll   42nd\n\n\n end  ",
]
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = [
    "found",
    "computed",
    "Row",
    "count",
    "start",
    "size",
    "text_hash",
    "words",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioubdgkl")
    return [
        str(rng.randrange(vocab_size)).translate(digit_to_letter) for _ in range(count)
    ]


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return the edge-case texts with unique IDs, plus rows with null IDs and one duplicate row."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, *((None, text) for text in EDGE_CASE_TEXTS[:4]), rows[-1]]


def create_documents_df(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
