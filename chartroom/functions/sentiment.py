"""Lexicon-based sentiment scoring for fan forum text, with negation and intensifier handling.

The rules follow VADER (Hutto and Gilbert, 2014). The lexicon is tailored to music forums, where
the loudly crying emoji is not negative and "fire" is positive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    signum,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from chartroom.functions.text import LETTER_OR_NUMBER, URL_PATTERN

# Words and emoji grouped by valence, from strongly positive to strongly negative.
VALENCES = {
    2: """adore amazing awesome beautiful best brilliant excellent fantastic flawless gorgeous
        iconic incredible legendary love loved loves masterpiece perfect stunning wonderful
        대박 사랑해 최고 ❤ 💖 💜 😍 🥰""",
    1: """banger better bop catchy cool cute enjoy enjoyed excited favorite favourite fire fun glad
        good great happy impressive liked nice proud slay talented thanks underrated win wow
        ㅋㅋ ㅋㅋㅋ ㅎㅎ 좋아 좋아요 ✨ 🎉 👍 👏 🔥 😂 😊""",
    -1: """annoying bad bland boring cringe disappointed disappointing dislike flop lazy meh mess
        messy overrated poor sad scandal tired unfair upset weak worried worse
        ㅜㅜ ㅠㅠ 별로 싫어 👎 💔 😞 😢 🙄""",
    -2: """awful disaster disgusting garbage hate hated hates horrible pathetic terrible toxic
        trash unlistenable worst 최악 😡 🤬 🤮""",
}

NEGATIONS = "aint arent cannot cant didnt doesnt dont hardly isnt never no not wasnt without wont 안"
INTENSIFIERS = "absolutely extremely really so super totally very 너무 정말 진짜"

# "Not good" is milder than "bad", so negation flips a word's polarity and reduces its magnitude.
NEGATION_MULTIPLIER = -0.75
INTENSIFIER_MULTIPLIER = 1.5
NEGATION_WINDOW = 3

# Negation scope ends at a clause boundary.
CLAUSE_DELIMITERS = ".,;!?\n"
SCOPE_TERMINATORS = ["but", *CLAUSE_DELIMITERS]

LEXICON_TOKENS = [
    *" ".join([*VALENCES.values(), NEGATIONS, INTENSIFIERS]).split(),
    *SCOPE_TERMINATORS,
]

# Matches a word, an emoji, or a clause delimiter.
TOKEN = rf"[{LETTER_OR_NUMBER}]+|\p{{So}}|[{CLAUSE_DELIMITERS}]"

# Controls how fast the normalized score approaches -1 or 1: one strong word scores about 0.7.
SATURATION = 4

# Tokens within this distance before "but" count as a concession, as in "slow to start but lovely".
CONCESSION_WINDOW = 3


def _tokenize(text: Column | str) -> Column:
    normalized = lower(regexp_replace(text, f"{URL_PATTERN}|['’]", ""))
    return regexp_extract_all(normalized, lit(TOKEN), 0)


def _valence(token: Column) -> Column:
    return coalesce(
        *[
            when(token.isin(words.split()), valence)
            for valence, words in VALENCES.items()
        ],
        lit(0),
    )


def sentiment(text: Column | str) -> Column:
    """Score sentiment between -1 and 1; exactly 0 for neutral text and null for null input."""

    def make_state(total: Column, negated_for: Column, emphasis: Column) -> Column:
        return struct(
            total.alias("total"),
            negated_for.alias("negated_for"),
            emphasis.alias("emphasis"),
        )

    def update_state(acc: Column, token: Column) -> Column:
        negation_factor = when(acc["negated_for"] > 0, NEGATION_MULTIPLIER).otherwise(
            1.0
        )
        unmatched_state = make_state(acc["total"], acc["negated_for"] - 1, lit(1.0))
        matched_state = make_state(
            acc["total"] + _valence(token) * negation_factor * acc["emphasis"],
            when(token.isin(NEGATIONS.split()), NEGATION_WINDOW)
            .when(token.isin(SCOPE_TERMINATORS), 0)
            .otherwise(acc["negated_for"] - 1),
            when(token.isin(INTENSIFIERS.split()), INTENSIFIER_MULTIPLIER).otherwise(
                1.0
            ),
        )
        return when(token.isin(LEXICON_TOKENS), matched_state).otherwise(
            unmatched_state
        )

    def normalize_score(acc: Column) -> Column:
        return acc["total"] / sqrt(acc["total"] * acc["total"] + SATURATION)

    return aggregate(
        _tokenize(text),
        make_state(lit(0.0), lit(0), lit(1.0)),
        update_state,
        normalize_score,
    )


def extract_sentiment_features(text: Column | str) -> Column:
    """Extract a text's distinct features for the sentiment model, as 64-bit hashes.

    Each token is hashed with its negation and concession flags. The sign of its valence is hashed
    the same way, so the lexicon helps when labels are scarce. Null text yields an empty array.
    """

    def featurize_tokens(tokens: Column) -> Column:
        def hash_with_context(token: Column, index: Column) -> Column:
            is_negated = get(tokens, index - 1).isin(NEGATIONS.split()).eqNullSafe(True)
            next_tokens = [
                get(tokens, index + offset + 1) for offset in range(CONCESSION_WINDOW)
            ]
            is_concession = lit("but").isin(*next_tokens).eqNullSafe(True)
            features = (token, signum(_valence(token)))
            return array(
                *[xxhash64(feature, is_negated, is_concession) for feature in features]
            )

        return array_distinct(flatten(transform(tokens, hash_with_context)))

    # Bind the tokens to a lambda variable to avoid re-tokenizing the text on every reference.
    return transform(array(coalesce(_tokenize(text), array())), featurize_tokens)[0]
