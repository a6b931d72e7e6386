"""Corpus table readers and column expressions shared by all native operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from chartroom.operators.joins import join_few
from chartroom.sources.folder import Folder

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a corpus folder."""
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").literal)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of the word pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark's subexpression elimination does not apply inside lambda functions, so an expensive
    column referenced in a lambda would otherwise be recomputed for each array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash the seeds to a uniform value in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def document_key() -> Column:
    """Build ``document``, a compact non-null key that distinguishes texts sharing a doc_id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("revision")).alias(
        "document"
    )


def to_keyed_rows(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its key to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), document_key() if key is None else key)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on the ``document`` key."""
    remaining = join_few(
        to_keyed_rows(docs), excluded_docs.select("document"), "document", "left_anti"
    )
    return remaining.select("row.*")
