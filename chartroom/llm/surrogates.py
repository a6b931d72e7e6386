"""Replace PII with keyed, format-preserving surrogates, using built-in functions.

Each distinct entity in the corpus gets one surrogate, so references stay consistent within and
across documents. Surrogates preserve the format: digits stay digits, letters keep their script,
separators and capitalization are retained, card numbers pass the Luhn check and addresses are
valid. A name from the name lists maps to another of the same gender and script.

A generated surrogate is rejected and regenerated if it collides with a real entity in the corpus
or with another surrogate. Distinct entities therefore stay distinct, and no generated value
leaks a real one.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    isnull,
    left,
    length,
    lit,
    lower,
    nvl2,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from chartroom.llm.corpus import document_key, to_keyed_rows, let
from chartroom.llm.entities import (
    SECRET_PREFIX,
    parse_entity,
    build_entity_pattern,
    is_numeric_kind,
    get_name_lists,
    with_check_digit,
)
from chartroom.operators.frames import filter_on_computed_column, union_all
from chartroom.operators.joins import join_few
from chartroom.runtime import ScratchTables, materialize, shuffles_freed_early, spread

# (pattern, alphabet) pairs: a character is replaced from the alphabet of the first matching pattern.
# Vowels map to vowels so that names remain pronounceable.
CHARACTER_CLASSES = (
    (r"\d", "0123456789"),
    (r"[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvwz"),
    (r"[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфш"),
    (r"[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHangul}", "가나다라마바사아자하"),
    (r"\p{IsHan}", "山川田中林森木本井石"),
)
HEX_LETTERS = "abcdef"

# After this many collisions, assume the value space is saturated and add a character.
ATTEMPTS_PER_LENGTH = 4


def pseudonymize(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the ``kinds`` of the replaced mentions.

    The same ``key`` maps an entity to the same surrogate in any corpus, unless a collision forces
    a retry. If no key is given, a fingerprint of the corpus's entities is used instead.
    Spark query plans expose a digest of the key, so protect the logs like the key itself.

    Null texts and texts without mentions are unchanged. All rows and other columns are preserved;
    an existing ``kinds`` column is overwritten. Only texts with mentions are ever shuffled.
    """
    mentions = regexp_extract_all("text", build_entity_pattern(col("text")), 0)
    texts = spread(docs.select(document_key(), "text"))
    with ScratchTables() as scratch, shuffles_freed_early(docs.sparkSession):
        mentions_df = scratch.keep(
            filter_on_computed_column(
                texts, "mentions", mentions, lambda matches: size(matches) > 0
            )
            .select("document", posexplode("mentions").alias("place", "mention"))
            .distinct()
            .withColumn("entity", parse_entity(col("mention")))
        )
        surrogates = build_surrogate_table(
            mentions_df.select("entity").dropna().distinct(), key
        )
        replacement = _match_format(
            col("mention"), col("entity.kind"), col("surrogate")
        )
        replacement = nvl2("entity", replacement, "mention").alias("text")
        edit = struct("place", "entity.kind", replacement)
        edits = join_few(mentions_df, surrogates, "entity", "left").groupBy("document")
        edits = edits.agg(sort_array(collect_list(edit)).alias("changes"))
        docs_with_edits = join_few(to_keyed_rows(docs), edits, "document", "left")

    original_text = col("row.text")
    gaps = split(original_text, build_entity_pattern(original_text))
    segments = zip_with(
        gaps, "changes.text", lambda gap, new_text: concat_ws("", gap, new_text)
    )
    text = when(isnull("changes"), original_text).otherwise(array_join(segments, ""))
    kinds = coalesce(array_compact("changes.kind"), array())
    row = col("row").withField("text", col("text")).withField("kinds", kinds)
    return (
        docs_with_edits.withColumn("text", text)
        .select(row.alias("row"))
        .select("row.*")
    )


def build_surrogate_table(entities: DataFrame, key: str | None = None) -> DataFrame:
    """Assign each distinct ``entity`` a ``surrogate`` that is unique within its kind.

    Listed names are rotated within their lists, which cannot cause collisions. Other surrogates
    are generated in rounds. Each round groups the candidates with the values already in use and
    assigns each unused value to the first entity that generated it. The remaining entities retry.
    """
    with ScratchTables() as scratch:
        entities = scratch.keep(entities)
        secret = hashlib.sha256(
            (_fingerprint_entities(entities) if key is None else key).encode()
        ).hexdigest()
        is_listed_name = col("entity.kind") == "listed_name"
        rotated_name = _build_name_rotation(secret)[col("entity.value")].alias(
            "surrogate"
        )
        assigned_dfs = [entities.filter(is_listed_name).select("entity", rotated_name)]
        reserved_dfs = [entities.select(col("entity").alias("claim"))]
        pending_df = entities.filter(~is_listed_name)
        for attempt in count():
            candidate = col("entity").withField(
                "value", _generate_surrogate(col("entity"), secret, attempt)
            )
            combined_df = union_all(
                [pending_df.select("entity", candidate.alias("claim")), *reserved_dfs]
            )
            is_available = F.count("*") == F.count("entity")
            attempt_df = scratch.keep(
                combined_df.groupBy("claim")
                .agg(
                    sort_array(collect_list("entity")).alias("rivals"),
                    is_available.alias("free"),
                )
                .select("claim", "free", posexplode("rivals").alias("place", "entity"))
                .selectExpr("entity", "claim", "free and place = 0 as granted")
            )
            assigned_dfs.append(
                attempt_df.filter("granted").selectExpr(
                    "entity", "claim.value as surrogate"
                )
            )
            reserved_dfs.append(attempt_df.filter("granted").select("claim"))
            pending_df = attempt_df.filter("not granted")
            if pending_df.isEmpty():
                return materialize(union_all(assigned_dfs))


def _fingerprint_entities(entities: DataFrame) -> str:
    checksums = [bit_xor(xxhash64(lit(salt), "entity")) for salt in range(2)]
    return repr(tuple(entities.agg(*checksums).first()))


def _build_name_rotation(secret: str) -> Column:
    """Map each listed name to the next one in its list, ordered cyclically by keyed HMAC."""
    pairs = []
    for names in get_name_lists():
        shuffled_names = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        pairs += zip(
            shuffled_names, [*shuffled_names[1:], shuffled_names[0]], strict=True
        )
    return str_to_map(
        lit(",".join(f"{name}:{next_name}".lower() for name, next_name in pairs))
    )


def _generate_surrogate(entity: Column, secret: str, attempt: int) -> Column:
    """Generate a format-preserving candidate, seeded by the secret, entity and attempt number."""
    kind = entity["kind"]
    value = entity["value"]
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    # Preserve a card's network digit, a secret's vendor prefix and an email's top-level domain.
    vendor_prefix = regexp_extract(value, f"^{SECRET_PREFIX}", 0)
    prefix = (
        when(kind == "card", value.substr(1, 1))
        .when(kind == "secret", vendor_prefix)
        .otherwise("")
    )
    suffix = when(kind == "email", regexp_extract(value, r"\.[^.]*+$", 0)).otherwise("")
    body = substr(left(value, length(value) - length(suffix)), length(prefix) + 1)
    padding = when(is_numeric_kind(kind), "0" * extra_length).otherwise(
        ("an" * extra_length)[:extra_length]
    )
    is_hex = (kind == "secret") & value.rlike(r"^\p{XDigit}++$")

    def generate_from_seed(seed: Column) -> Column:
        def random_index(position: Column, num_choices: Column) -> Column:
            digest = sha2(concat(seed, position.cast("string")), 256)
            return (
                conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_choices
            ).cast("int")

        randomized = concat(
            prefix,
            _randomize_characters(concat(body, padding), is_hex, random_index),
            suffix,
        )
        candidate = let(
            randomized, lambda x: when(kind == "card", with_check_digit(x)).otherwise(x)
        )
        return when(
            kind == "ip", _generate_ip_address(value, extra_length, random_index)
        ).otherwise(candidate)

    return let(
        sha2(concat_ws(":", lit(f"{secret}:{attempt}"), kind, value), 256),
        generate_from_seed,
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _randomize_characters(
    text: Column, is_hex: Column, random_index: Callable[[Column, Column], Column]
) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same character class and case."""

    def replace_character(
        character: Column, position: Column, is_hex: Column
    ) -> Column:
        def sample_from(alphabet: Column) -> Column:
            replacement = substring(
                alphabet, random_index(position, length(alphabet)) + 1, 1
            )
            return coalesce(_match_case(character, replacement), character)

        alphabets = [
            when(lower(character).rlike(pattern), letters)
            for pattern, letters in CHARACTER_CLASSES
        ]
        return let(
            coalesce(when(is_hex & (character > "9"), HEX_LETTERS), *alphabets),
            sample_from,
        )

    def replace_all(is_hex: Column) -> Column:
        return transform(
            _split_characters(text),
            lambda character, i: replace_character(character, i, is_hex),
        )

    return array_join(let(is_hex, replace_all), "")


def _generate_ip_address(
    value: Column,
    expansion_level: int,
    random_index: Callable[[Column, Column], Column],
) -> Column:
    """Generate an IP address, widening the octet range as ``expansion_level`` increases.

    Octets keep their digit count at level 0, take any 8-bit value at level 1, and can exceed
    eight bits at higher levels.
    """

    def generate_octet(original_octet: Column, position: Column) -> Column:
        if expansion_level:
            return random_index(position, lit(128 << expansion_level)).cast("string")
        width_index = length(original_octet) - 1
        min_value = lit([1, 10, 100])[width_index]
        num_choices = lit([9, 90, 155])[width_index]
        return (min_value + random_index(position, num_choices)).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _match_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators or capitalization to the surrogate."""

    def count_digits(prefix_length: Column) -> Column:
        return regexp_count(left(mention, prefix_length), lit(r"\d"))

    def replace_digit(character: Column, position: Column) -> Column:
        digit = substring(surrogate, count_digits(position + 1), 1)
        return when(character.rlike(r"\d"), digit).otherwise(character)

    extra_digits = substr(surrogate, count_digits(length(mention)) + 1)
    number = concat(
        array_join(transform(_split_characters(mention), replace_digit), ""),
        extra_digits,
    )
    word = array_join(
        zip_with(_split_characters(mention), _split_characters(surrogate), _match_case),
        "",
    )
    word = when(mention.rlike(r"^\p{Lu}++$"), upper(surrogate)).otherwise(word)
    skip_formatting = (kind == "secret") | mention.rlike(r"^\d++$")
    return (
        when(skip_formatting, surrogate)
        .when(is_numeric_kind(kind), number)
        .otherwise(word)
    )


def _match_case(model: Column, character: Column) -> Column:
    return when(model != lower(model), upper(character)).otherwise(character)
