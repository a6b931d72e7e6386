"""Benchmark decontamination: find training documents that overlap with test items.

Items are split into sliding windows of words, which are looked up as phrases in the corpus's
:class:`~chartroom.llm.phrase_index.PhraseIndex`. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from chartroom.llm.corpus import let, index_range, text_or_empty, exclude_documents
from chartroom.llm.phrase_index import PhraseIndex, extract_terms
from chartroom.operators.joins import join_few
from chartroom.runtime import (
    ScratchTables,
    materialize,
    create_scratch_folder,
    shuffles_freed_early,
)

WINDOW_WORDS = 13

# A document is contaminated if benchmark matches cover at least this percentage of its words.
CONTAMINATION_THRESHOLD_PERCENT = 5


def item_windows(benchmark: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return the distinct word windows per ``item_id`` as ``terms``, with a hash as ``phrase``.

    An item shorter than ``window_size`` yields one window, and an item with no words yields none.
    """
    if window_size < 1:
        raise ValueError(f"a window cannot have {window_size} words")

    def build_windows(terms: Column) -> Column:
        length = least(size(terms), lit(window_size))
        return transform(
            index_range(size(terms) - length + 1),
            lambda start: transform(
                index_range(length), lambda offset: terms[start + offset]
            ),
        )

    window_terms = explode(let(extract_terms(text_or_empty()), build_windows)).alias(
        "terms"
    )
    phrase = unhex(md5(array_join("terms", " "))).alias("phrase")
    return (
        benchmark.select("item_id", window_terms)
        .filter("size(terms) > 0")
        .distinct()
        .select("*", phrase)
    )


def compute_index_overlap(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute the benchmark overlap of each indexed row.

    Output columns: document, doc_id, n_words, n_hit, item_ids, spans and contaminated.

    ``spans`` lists every window match, and ``n_hit`` counts the words these matches cover.
    ``item_ids`` holds the distinct, sorted ids of the matching items. Benchmark rows that share an
    id count as one item; rows with a null id contribute hits but are not listed. A document is
    never contaminated if it has no words or if the benchmark is empty.
    """
    with ScratchTables() as scratch:
        windows = scratch.keep(item_windows(benchmark, window_size))
        matches = index.find_exact(windows.select("phrase", "terms").distinct())
        hits = (
            join_few(matches, windows.select("phrase", "item_id"), "phrase")
            .groupBy("document")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                sort_array(collect_set(struct("start", "end"))).alias("spans"),
            )
        )
        report = join_few(index.documents, hits, "document", "left")
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )
    return (
        report.withColumns(
            {name: coalesce(name, array()) for name in ("item_ids", "spans")}
        )
        .withColumns(
            {
                "doc_id": col("document.doc_id"),
                "n_hit": _count_covered_words(col("spans")),
            }
        )
        .withColumn("contaminated", is_contaminated)
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Run :func:`compute_index_overlap` on every row of ``docs`` using a temporary index."""
    folder = create_scratch_folder(docs.sparkSession)
    try:
        with shuffles_freed_early(docs.sparkSession):
            index = PhraseIndex.build(docs, folder.path)
            return materialize(
                compute_index_overlap(index, benchmark, window_size, threshold_percent)
            )
    finally:
        folder.remove()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged, preserving duplicates."""
    overlap = compute_benchmark_overlap(docs, benchmark, window_size, threshold_percent)
    return exclude_documents(docs, overlap.filter("contaminated"))


def _count_covered_words(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted by start."""

    def make_state(word_count: Column, end: Column) -> Column:
        return struct(word_count.cast("bigint").alias("words"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (greatest(span[field], acc["end"]) for field in ("start", "end"))
        return make_state(acc["words"] + end - start, end)

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["words"]
