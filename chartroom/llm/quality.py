"""Text quality rules: a table of thresholds compiled into one projection of built-in functions.

There is no shuffle and no Python runs on the executors. A text of n words takes O(n log n)
time. The rules follow Rae et al. (2021), relaxed to keep short and non-English prose.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from chartroom.llm.corpus import (
    WORD_PATTERN,
    let,
    index_range,
    text_or_empty,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+$"
REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "con de del el en es la las los no para por que se su un una y",
}

# Metric name -> (numerator, denominator) in the text stats. Raw counts have no denominator.
METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for a quality metric.

    A ratio is checked only if its denominator is at least ``evidence``. If ``languages`` is set,
    the rule applies only to documents whose ``lang`` is one of them.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    evidence: int = 1
    languages: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(METRICS)}"
            )

    def is_broken(self, stats: Column, language: Column) -> Column:
        """Return true if the text stats violate this rule, otherwise false or null."""
        numerator, denominator = METRICS[self.measure]
        value = stats[numerator]
        if denominator:
            value = when(
                stats[denominator] >= self.evidence,
                try_divide(value, stats[denominator]),
            )
        out_of_range = (value < lit(self.least)) | (value > lit(self.most))
        return (
            out_of_range & language.isin(*self.languages)
            if self.languages
            else out_of_range
        )


# A text that fails any of these is too short or too repetitive to be useful in any language.
BASE_THRESHOLDS = (
    Threshold("words", least=10),
    Threshold("repeated_word_share", most=0.2),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=2, most=15),
    Threshold("symbols_per_word", most=0.25),
    Threshold("stop_word_share", least=0.02, evidence=50, languages=tuple(STOP_WORDS)),
    Threshold("doubled_word_share", most=0.4),
    Threshold("duplicate_line_share", most=0.5, evidence=4),
    Threshold("bullet_line_share", most=0.9, evidence=4),
    Threshold("ellipsis_line_share", most=0.5, evidence=4),
    Threshold("words_per_line", least=2, evidence=10),
)


def assess_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Add text stats, ``failed_rules`` and a ``kept`` flag (true if no rule failed) to each row.

    A null or empty text has all counts 0 and can fail only a bound on ``words``. Bounds are
    inclusive. Language-specific rules are skipped for rows without a known ``lang``.
    Duplicate rows are evaluated independently, and existing output columns are overwritten.
    """
    assessed_df = docs.select(
        struct("*").alias("row"), _evaluate_rules(docs, thresholds).alias("verdict")
    )
    added_columns = assessed_df.schema["verdict"].dataType.names
    passthrough_columns = [
        col("row")[name].alias(name) for name in docs.drop(*added_columns).columns
    ]
    return assessed_df.select(*passthrough_columns, "verdict.*")


def filter_by_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, without adding columns."""
    return docs.filter(_evaluate_rules(docs, thresholds)["kept"])


def _evaluate_rules(docs: DataFrame, thresholds: Sequence[Threshold]) -> Column:
    language = col("lang") if "lang" in docs.columns else lit(None).cast("string")

    def apply_thresholds(stats: Column) -> Column:
        violations = [
            when(rule.is_broken(stats, language), rule.measure) for rule in thresholds
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return stats.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return let(_compute_text_stats(text_or_empty()), apply_thresholds)


def _compute_text_stats(text: Column) -> Column:
    base_stop_words = {word for words in STOP_WORDS.values() for word in words.split()}
    stop_words = sorted(
        {
            form
            for word in base_stop_words
            for form in (word, word.title(), word.upper())
        }
    )

    def count_if(items: Column, predicate: Callable[..., Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_words)),
            "n_repeat_words": _count_repeated_window_words(words),
            "n_doubled_words": count_if(
                words, lambda word, i: word == get(words, i - 1)
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in stats.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    In most texts all n-gram hashes are distinct, which rules out repeats. Only the remaining
    texts have their n-grams built as strings and sorted, so that duplicates are adjacent.
    """
    starts = index_range(size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = transform(
            repeat_starts, lambda start, i: start - get(repeat_starts, i - 1)
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + F.least(gap, lit(REPEAT_WINDOW))
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = size(array_distinct(hashes)) == size(starts)
    repeated_word_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    return when(all_distinct, 0).otherwise(repeated_word_count)
