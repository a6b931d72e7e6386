"""Synthetic documents for corpus operator tests, and helpers for the reference implementations."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import Record, make_df, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n  Leading and trailing\tspace \n\n",
    "ÉCOLE École école İstanbul straße 😀 no\u00a0break\u2028line \x1c \x85 nul\x00byte",
    "안녕하세요 여러분 안녕하세요",
    "x" * 70_000,
]

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    """row document unit size copies order piece offset count node key salt term
    position verdict changes mentions bloom_cell bloom_bits col a.b""".split()
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English web documents with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the name as its value."""
    return docs.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def clashing_columns_preserved(rows: list[Record]) -> bool:
    """Return whether ``rows`` is non-empty and retains the :func:`with_clashing_columns` values."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_NAMES
    )


def generate_random_words(
    rng: Random, length: int, vocab_size: int = 1_000_000
) -> list[str]:
    """Sample words uniformly from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_jvm_only_plan(df: DataFrame) -> bool:
    """Return whether the physical plan runs without Python on the executors."""
    return not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def run_corpus_sql(query: str, data_dir: str) -> list[Record]:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
