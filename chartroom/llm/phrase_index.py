"""A positional inverted index with phrase and proximity search, using Spark built-ins.

As in search engines, the index is partitioned by document: each task writes its texts as one
segment, with postings sorted by term. Postings are never shuffled during the build, and the posting
list of a frequent term is distributed across all segments. Terms are stored as 64-bit hashes::

    <folder>/postings/   term, doc_id, revision, position
    <folder>/lexicon/    term, frequency
    <folder>/documents/  document, n_words

Searches take ``phrases`` with a unique, non-null key ``phrase`` and an array column ``terms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chartroom.llm.corpus import ascii_lower, document_key, text_or_empty, extract_words
from chartroom.operators.joins import join_few, sift
from chartroom.runtime import ScratchTables, materialize
from chartroom.sources.folder import Folder

# A term is a run of ASCII letters, digits and non-ASCII characters. Separators are enumerated
# because the JVM matches a class of single characters several times faster than one of many ranges.
SEPARATORS = "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
TERM_PATTERN = f"[^{SEPARATORS}]+"

# Read full posting lists for this many of a phrase's rarest terms; check the rest only at matches.
LEADING_TERMS = 2


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing A-Z."""
    return extract_words(ascii_lower(text), TERM_PATTERN)


class PhraseIndex:
    """A persisted corpus index that can be queried repeatedly without the source texts."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.postings = spark.read.parquet((folder / "postings").literal).select(
            "term", struct("doc_id", "revision").alias("document"), "position"
        )
        self.lexicon = spark.read.parquet((folder / "lexicon").literal)
        self.documents = spark.read.parquet((folder / "documents").literal)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word of ``docs`` in the new folder ``path``. A partial index cannot be opened.

        Every row is listed in ``documents``, even if it has no words. Different texts with the
        same id, or a null id, are treated as separate documents.
        """
        spark = docs.sparkSession
        folder = Folder(docs.sparkSession, path)
        words = posexplode(extract_terms(text_or_empty())).alias("position", "word")
        (
            docs.select(document_key(), "text")
            .select("document.*", words)
            .select(xxhash64("word").alias("term"), "doc_id", "revision", "position")
            .sortWithinPartitions("term")
            .write.parquet((folder / "postings").path)
        )
        postings_by_term = spark.read.parquet((folder / "postings").literal).groupBy(
            "term"
        )
        postings_by_term.agg(count("*").alias("frequency")).write.parquet(
            (folder / "lexicon").path
        )
        n_words = (
            regexp_count(text_or_empty(), lit(TERM_PATTERN))
            .cast("bigint")
            .alias("n_words")
        )
        docs.select(document_key(), n_words).write.parquet((folder / "documents").path)
        return cls(spark, path)

    def find_exact(self, phrases: DataFrame) -> DataFrame:
        """Return one row per exact phrase match: ``phrase``, ``document``, ``start`` and ``end``.

        Positions are zero-based word offsets, and the end is exclusive. Matches may overlap, and a
        phrase without terms never matches.

        Each posting implies a candidate start: its position minus the term's offset in the phrase.
        The posting lists of the rarest terms are intersected first, so the long lists of frequent
        terms are shuffled only for the remaining candidate documents.
        """
        with ScratchTables() as scratch:
            ranked_terms = scratch.keep(self._rarest_first(phrases))
            leading_terms = ranked_terms.filter(col("rarity") <= LEADING_TERMS)
            start = (col("position") - col("offset")).alias("start")
            term_hits = join_few(self.postings, leading_terms, "term").select(
                "*", start
            )
            # Duplicate rows produce duplicate hits, so count distinct terms instead of hits.
            matched_count = expr("bit_count(bit_or(shiftleft(1, rarity)))")
            required_count = least("length", lit(LEADING_TERMS))
            candidates = scratch.keep(
                _filter_phrase_matches(term_hits, matched_count, required_count)
            )

            expected_postings = join_few(
                candidates, ranked_terms.drop("length"), "phrase"
            ).withColumn("position", col("start") + col("offset"))
            postings, _ = sift(self.postings, candidates, "document")
            term_hits = expected_postings.join(
                postings, ["document", "position", "term"], "left_semi"
            )
            end = (col("start") + col("length")).alias("end")
            matches = _filter_phrase_matches(term_hits, count("*"), col("length"))
            return materialize(matches.select("phrase", "document", "start", end))

    def find_near(self, phrases: DataFrame, window_size: int) -> DataFrame:
        """Find spans of at most ``window_size`` words containing all of a phrase's terms in any order.

        Returns the same columns as :meth:`find_exact`. A match starts at one of the terms and ends
        as early as possible. A term repeated in the phrase only needs to occur once.
        """
        if window_size < 1:
            raise ValueError(f"no match fits into {window_size} words")
        position_bin = floor(col("position") / window_size)
        with ScratchTables() as scratch:
            ranked_terms = self._rarest_first(
                phrases.withColumn("terms", array_distinct("terms"))
            )
            ranked_terms = scratch.keep(ranked_terms)
            # Every match contains the rarest term, so search only its bin and the adjacent bins.
            neighbor_bins = explode(sequence(position_bin - 1, position_bin + 1)).alias(
                "stretch"
            )
            rarest_postings = join_few(
                self.postings, ranked_terms.filter("rarity = 1"), "term"
            )
            candidate_bins = scratch.keep(
                rarest_postings.select("phrase", "document", neighbor_bins).distinct()
            )

            postings, _ = sift(
                self.postings.withColumn("stretch", position_bin),
                candidate_bins,
                "document",
            )
            nearby_postings = (
                join_few(candidate_bins, ranked_terms, "phrase")
                .join(postings.distinct(), ["document", "stretch", "term"])
                .select("phrase", "document", "length", "position", "term")
            )
            lookahead = Window.partitionBy("phrase", "document").orderBy("position")
            lookahead = lookahead.rangeBetween(0, window_size - 1)
            last_term = get(array_distinct("ahead.term"), col("length") - 1)
            last_term_index = array_position("ahead.term", last_term).cast("int") - 1
            matches = nearby_postings.withColumn(
                "ahead",
                sort_array(collect_list(struct("position", "term")).over(lookahead)),
            ).select(
                "phrase",
                "document",
                col("position").alias("start"),
                (get("ahead.position", last_term_index) + 1).alias("end"),
            )
            return materialize(matches.filter(isnotnull("end")))

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase ``term`` with its ``offset`` and frequency rank (``rarity``).

        Phrases containing a term missing from the lexicon cannot match and are dropped.
        """
        terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "word"),
        ).select("phrase", "length", "offset", xxhash64("word").alias("term"))
        phrase_window = Window.partitionBy("phrase")
        return (
            join_few(self.lexicon, terms, "term")
            .withColumn("known", count("*").over(phrase_window))
            .withColumn(
                "rarity",
                row_number().over(phrase_window.orderBy("frequency", "offset")),
            )
            .filter("known = length")
            .drop("known", "frequency")
        )


def _filter_phrase_matches(
    term_hits: DataFrame, count_expr: Column, required_count: Column
) -> DataFrame:
    """Return phrase start positions where the aggregated hit count equals ``required_count``."""
    hit_counts = term_hits.groupBy("phrase", "length", "document", "start").agg(
        count_expr.alias("tally")
    )
    return hit_counts.filter(col("tally") == required_count).drop("tally")
