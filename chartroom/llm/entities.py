"""PII detection with regular expressions and name lists, using only built-in functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from chartroom.llm.corpus import let

# Common given names by script and gender. A name is only replaced by one from the same list.
GIVEN_NAMES = {
    "latin female": """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth
        Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary
        Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula""",
    "latin male": """Andreas Antonio Carlos Daniel David Diego Felix George Hans Henry Jacques
        James Javier John Joseph Juan Klaus Louis Lukas Michael Miguel Nicolas Oliver Pablo Paul
        Peter Pierre Richard Robert Stefan Thomas William""",
    "cyrillic female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "greek female": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    "greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    "hangul female": "미경 서연 서윤 수빈 영희 유진 은지 지영 지은 하은",
    "hangul male": "도윤 동현 민수 민준 서준 성호 영수 준호 지훈 철수",
}

# Common Korean family names. They directly precede the given name, without a space.
HANGUL_FAMILY_NAMES = "강 권 김 박 서 송 신 오 윤 이 임 장 정 조 최 한"

HONORIFICS = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra"

# Labels that precede a secret, and well-known credential prefixes.
SECRET_LABEL = r"(?i:key|password|passwd|secret|token)[\"']? ?[:=] ?[\"']?|Bearer "
SECRET_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|sk-|sk_live_|xox[abp]-)"

# The pattern for each entity kind, in the order of precedence used to classify a mention.
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
BASE_PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}][\p{L}\p{N}.-]{0,252}\.\p{L}{2,24}",
    "ip": rf"{OCTET}(?:\.{OCTET}){{3}}",
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"[\d() .-]++",
}

# Patterns that locate mentions in text. A phone match excludes the country code, so the number
# resolves to the same entity with or without it.
PATTERNS = (
    rf"(?<![._%+-]){BASE_PATTERNS['email']}",
    rf"(?<!\d\.){BASE_PATTERNS['ip']}(?!\.\d)",
    BASE_PATTERNS["card"],
    BASE_PATTERNS["national_id"],
    r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3,4}[.-]\d{4}",
    r"(?=(?:[ ().-]{0,2}\d){7})(?<=\+\d{1,3}[ .-])(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){3,13}",
    rf"{SECRET_PREFIX}[\w-]{{16,}}+",
    rf"(?=[\w+/-]{{8}})(?<={SECRET_LABEL})(?=[A-Za-z_+/-]*+\d)[\w+/-]++",
)
UNSPACED_PHONE = r"(?=\d)(?<=\+\d)\d{7,14}(?!\d)"

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}&&[^가-힣]])"
FAMILY_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"


def get_name_lists() -> list[list[str]]:
    """Return the fixed name lists, grouped by script and, for given names, by gender."""
    return [names.split() for names in (*GIVEN_NAMES.values(), HANGUL_FAMILY_NAMES)]


def build_entity_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all entity mentions in ``text``.

    A person is detected by a listed given name or an honorific before a family name. Each part of
    that name is then matched anywhere in the text, including on its own or in uppercase.
    """
    spaced_given = _given_name_pattern(hangul=False)
    hangul_given = _given_name_pattern(hangul=True)
    hangul_family = _regex_alternation(HANGUL_FAMILY_NAMES.split())
    static_pattern = (
        f"{WORD_START}{_regex_alternation(PATTERNS)}{WORD_END}|{UNSPACED_PHONE}"
    )
    person_pattern = (
        rf"(?=[\p{{Lu}}가-힣]){WORD_START}(?:{hangul_family}{hangul_given}"
        rf"|(?:({spaced_given})(?: {spaced_given})?|{_regex_alternation(HONORIFICS.split())}\.?(?: {spaced_given})?)"
        rf" (?!\1{WORD_END}){FAMILY_NAME}{WORD_END})"
    )

    def add_name_parts(full_names: Column) -> Column:
        joined_names = regexp_replace(
            array_join(full_names, " "), f"{hangul_family}(?={hangul_given})", ""
        )
        parts = array_except(split(joined_names, r"\.? "), lit(HONORIFICS.split()))
        # Sort descending so the alternation tries a compound name before its first part.
        variants = sort_array(
            concat(parts, transform(parts, lambda part: upper(part))), False
        )
        prefix = f"{static_pattern}|{WORD_START}{hangul_family}(?={hangul_given})|(?:{WORD_START}|(?<={hangul_family}))(?:"
        extended_pattern = concat(
            lit(prefix), array_join(variants, "|"), lit(f"){WORD_END}")
        )
        return when(size(full_names) == 0, static_pattern).otherwise(extended_pattern)

    return let(regexp_extract_all(text, lit(person_pattern), 0), add_name_parts)


def parse_entity(mention: Column) -> Column:
    """Parse a mention into a struct of its entity ``kind`` and normalized ``value``.

    Return null for a number that matches the card pattern but fails the Luhn check.
    """
    listed_names = [name.lower() for names in get_name_lists() for name in names]
    kind = coalesce(
        *[
            when(mention.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in BASE_PATTERNS.items()
        ],
        when(mention.rlike(rf"\d|^{SECRET_PREFIX}.{{16}}"), "secret"),
        when(lower(mention).isin(listed_names), "listed_name"),
        lit("family_name"),
    )

    def build_entity(kind: Column) -> Column:
        digits = regexp_replace(mention, r"\D", "")
        value = when(is_numeric_kind(kind), digits).when(kind == "secret", mention)
        entity_struct = struct(
            kind.alias("kind"), value.otherwise(lower(mention)).alias("value")
        )
        return when(
            (kind != "card") | (with_check_digit(digits) == digits), entity_struct
        )

    return let(kind, build_entity)


def is_numeric_kind(kind: Column) -> Column:
    """Return whether entities of this kind are identified by their digits, ignoring separators."""
    return kind.isin("card", "national_id", "phone")


def with_check_digit(number: Column) -> Column:
    """Replace the last digit of a digit string with its Luhn check digit."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return when(product > 9, product - 9).otherwise(product)

    payload = left(number, length(number) - 1)
    weighted_digits = transform(
        regexp_extract_all(reverse(payload), lit(r"\d"), 0), apply_luhn_weight
    )
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _given_name_pattern(hangul: bool) -> str:
    name_lists = [
        names
        for label, names in GIVEN_NAMES.items()
        if label.startswith("hangul") == hangul
    ]
    return _regex_alternation(" ".join(name_lists).split())


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"
