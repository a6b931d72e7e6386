"""Word counting and phrase matching over tokenized texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    posexplode_outer,
    size,
)

from chartroom.operators.joins import join_few, sift
from chartroom.runtime import computed_once


def explode_word_occurrences(
    texts: DataFrame, words: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode word arrays so that one aggregation can compute term and document frequency.

    Each occurrence of a ``word`` produces a row with its ``position`` and ``is_use`` true. Each
    text then produces one row per distinct word with ``is_use`` false, so no document ID is needed.
    """
    exploded_words = posexplode_outer(concat("words", array_distinct("words")))
    return (
        texts.select(*passthrough_cols, words.alias("words"))
        .select(*passthrough_cols, size("words").alias("uses"), "words")
        .select(*passthrough_cols, "uses", exploded_words.alias("position", "word"))
        .filter("word is not null")
        .select(
            *passthrough_cols,
            "word",
            "position",
            (col("position") < col("uses")).alias("is_use"),
        )
    )


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join texts to the phrases they contain. Both inputs need a ``words`` array column.

    Returns the remaining columns of both sides, once per occurrence. Fixed-size Bloom filters
    prune candidates by first word and phrase length without a shuffle. Only the remaining n-grams
    are extracted and joined, so neither side has to be small, and a long phrase adds no cost
    where its first word does not occur.
    """
    phrases = phrases.filter(size("words") > 0).distinct()
    phrase_keys = computed_once(
        phrases.selectExpr("words[0] as opening", "size(words) as length")
    )
    # Phrases totalling n words have fewer than sqrt(2n) distinct lengths.
    phrase_lengths = phrase_keys.agg(collect_set("length")).scalar()
    passthrough_cols = [name for name in texts.columns if name != "words"]
    start_positions = texts.select(
        "*", posexplode_outer("words").alias("position", "opening")
    )
    start_positions, _ = sift(start_positions, phrase_keys, "opening")
    candidates = start_positions.withColumn("lengths", phrase_lengths).withColumn(
        "length", explode("lengths")
    )
    candidates, _ = sift(
        candidates.filter("position + length <= size(words)"),
        phrase_keys,
        "opening",
        "length",
    )
    ngrams = candidates.select(
        *passthrough_cols,
        F.slice("words", col("position") + 1, "length").alias("words"),
    )
    return join_few(ngrams, phrases, "words").drop("words")
