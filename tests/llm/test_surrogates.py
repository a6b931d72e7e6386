"""Test that PII surrogates preserve format, coreference and uniqueness.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import ipaddress
import re

import pytest

from chartroom.llm.entities import GIVEN_NAMES, HANGUL_FAMILY_NAMES
from chartroom.llm.queries import pseudonymized_documents
from chartroom.llm.surrogates import pseudonymize, build_surrogate_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    is_jvm_only_plan,
    with_clashing_columns,
)
from tests.support import make_df, collect_records, collect_tuples


def listed(category):
    return f"(?:{'|'.join(GIVEN_NAMES[category].split())})"


# Each case is (input text, space-separated PII fragments to replace, expected output regex).
FORMAT_CASES = [
    (
        "Mail Jo.Ng_7@mail2.example.com.",
        "Jo.Ng mail2",
        r"Mail [A-Z][a-z]\.[A-Z][a-z]_\d@[a-z]{4}\d\.[a-z]{7}\.com\.",
    ),
    ("иван@почта.рф", "иван почта", r"[а-я]{4}@[а-я]{5}\.рф"),
    (
        "+1 (319) 555-0132, 319.555.0132 or +13195550132",
        "0132",
        r"\+1 \((\d{3})\) (\d{3})-(\d{4}), \1\.\2\.\3 or \+1\1\2\3",
    ),
    ("Tel +49 30 5550 1234!", "5550", r"Tel \+49 \d\d \d{4} \d{4}!"),
    (
        "4111 1111 1111 1111=4111111111111111",
        "1111",
        r"(4\d{3}) (\d{4}) (\d{4}) (\d{4})=\1\2\3\4",
    ),
    ("no. 000-12-3456", "3456", r"no\. \d{3}-\d\d-\d{4}"),
    ("host 192.0.2.17###", "192.0.2.17", r"host \d{3}\.\d\.\d\.\d\d###"),
    ('TOKEN = "0A1B2C3D4E5F6A7B"', "0A1B", r'TOKEN = "(\d[A-F]){8}"'),
    ("use ghp_notARealTokenAtAllReally", "Real", r"use ghp_[A-Za-z]{24}"),
    (
        "Anna Schmidt met Peter Schmidt. Mr. Schmidt and ANNA left; Schmidtke stayed.",
        "Anna Peter ANNA",
        rf"({listed('latin female')}) (?!Schmidt)([A-Z][a-z]{{6}}) met {listed('latin male')} \2\. "
        r"Mr\. \2 and (?=[A-Z]+ )(?i:\1) left; Schmidtke stayed\.",
    ),
    (
        "Dr O'Neil-Smith is O'Neil-Smith",
        "Neil Smith",
        r"Dr ([A-Z]'[A-Z][a-z]{3}-[A-Z][a-z]{4}) is \1",
    ),
    (
        "Ольга Петрова и Ольга",
        "Ольга Петрова",
        rf"({listed('cyrillic female')}) [А-Я][а-я]{{6}} и \1",
    ),
    (
        "김민준은 왔다. 민준이 웃었다.",
        "김 민준",
        rf"[{HANGUL_FAMILY_NAMES}]({listed('hangul male')})은 왔다\. \1이 웃었다\.",
    ),
]

PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Licensed under the Apache License, Version 2.0. Anna came on 2023-06-30 at 12:30.",
    "Release 1.2.3.4.5 costs 1,234.50, up +3 10 times; 999.1.1.1 is no host and @home no mail.",
    "Order 4111111111111112 is no card, as it fails the check.",
    "The key: perseverance. Anna Anna Anna. " + "a." * 50_000,
]


def passes_luhn(number):
    weighted = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    ]
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def replaced(spark, texts, key="test key"):
    return [
        row.text for row in collect_tuples(pseudonymize(documents(spark, texts), key))
    ]


@pytest.fixture(scope="module")
def results(spark):
    texts = [*(text for text, _, _ in FORMAT_CASES), *PII_FREE_TEXTS]
    return dict(zip(texts, replaced(spark, texts), strict=True))


@pytest.mark.parametrize(("text", "private", "shape"), FORMAT_CASES)
def test_surrogate_replaces_pii_and_preserves_format(results, text, private, shape):
    assert re.fullmatch(shape, results[text]), results[text]
    assert not any(fragment in results[text] for fragment in private.split())


def test_texts_without_pii_are_unchanged(results):
    assert [results[text] for text in PII_FREE_TEXTS] == PII_FREE_TEXTS


def test_surrogates_are_valid_unique_and_consistent_across_documents(
    spark, nothing_fits
):
    hosts = [f"1.{n // 100}.{n // 10 % 10}.{n % 10}" for n in range(400)]
    cards = list(filter(passes_luhn, (f"5{n:015}" for n in range(2_000))))
    *surrogates, combined_text = replaced(
        spark, [*hosts, *cards, " and ".join(hosts + cards)]
    )
    assert combined_text == " and ".join(surrogates)
    assert len(set(surrogates)) == 600 and not set(surrogates) & {*hosts, *cards}
    assert all(ipaddress.ip_address(host) for host in surrogates[:400])
    assert all(passes_luhn(card) and len(card) == 16 for card in surrogates[400:])


def test_surrogates_are_lengthened_when_value_space_is_exhausted(spark):
    values_df = make_df(spark, "value string", zip("0123456789"))
    rows = collect_tuples(
        build_surrogate_table(
            values_df.selectExpr("struct('phone' as kind, value) as entity")
        )
    )
    assert len({row.surrogate for row in rows}) == 10
    assert all(re.fullmatch(r"\d{2,3}", row.surrogate) for row in rows)


def test_surrogates_depend_on_key_but_not_on_other_documents(spark, results):
    text = FORMAT_CASES[0][0]
    assert replaced(spark, [text, text.upper()]) == [
        results[text],
        results[text].upper(),
    ]
    assert replaced(spark, [text], "another key") != [results[text]]


def test_preserves_all_rows_and_extra_columns(spark):
    rows = [
        (n, text, None, None) for n in (None, 1, 1) for text in ("a@b.org", "x", None)
    ]
    output_rows = collect_records(
        pseudonymize(with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)))
    )
    assert len(output_rows) == 9 and clashing_columns_preserved(output_rows)
    assert sorted(row["kinds"] for row in output_rows) == [[]] * 6 + [["email"]] * 3
    assert len({row["text"] for row in output_rows} - {"a@b.org"}) == 3
    assert collect_records(pseudonymize(documents(spark, []))) == []


def test_query_replaces_only_pii_in_sample_documents(
    spark, corpus_dir, sample_documents
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+|(?i:[\da-f]{40})|\d{16}"
    )
    result_df = pseudonymized_documents(spark, corpus_dir)
    rows = collect_tuples(result_df)
    assert is_jvm_only_plan(result_df) and [row.doc_id for row in rows] == sorted(
        sample_documents
    )
    assert sum(row.n_replaced for row in rows) > 20
    for row in rows:
        original = sample_documents[row.doc_id]["text"]
        assert pii_pattern.split(row.text) == pii_pattern.split(original)
        for mention in pii_pattern.findall(original):
            is_non_card_number = mention.isdigit() and not (
                passes_luhn(mention) and "2" < mention < "7"
            )
            assert (mention in row.text) == is_non_card_number
