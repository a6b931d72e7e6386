"""Tests for column expressions on hand-picked values. All text samples are synthetic."""

import re
import sys
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

from chartroom.functions import chart_fields, credits, dates, payloads, text
from chartroom.functions.sentiment import sentiment
from tests.support import make_df, collect_records


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to each input value, preserving order."""

    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return [
            row["out"]
            for row in collect_records(
                df.select(column_fn(F.col("value")).alias("out"))
            )
        ]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that checks a column function against an ``{input: expected}`` mapping."""

    def assert_cases(column_fn, cases, data_type="string"):
        assert (
            dict(zip(cases, apply(column_fn, cases, data_type), strict=True)) == cases
        )

    return assert_cases


def test_clean_text(check):
    cases = {
        "see https://a.b/c~d#e ok": "see de ok",
        "안녕! https://x.y/z?q=1\nABC² rocks_": "안녕  ABC² rocks_",
        "e\u0301\u200d½\xa0\t😀": "e½\xa0\t",
        "a\r\nb": "a\r b",
        "HTTPS://a.b ht!tp://c": "HTTPSab httpc",
        " ": " ",
        "": "",
        None: None,
    }
    check(text.clean_text, cases)


def test_clean_text_matches_python_regex_for_code_points_assigned_in_both_runtimes(
    apply,
):
    assigned_chars = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cn", "Cs")
    )
    (assigned_chars,) = apply(
        lambda col: regexp_replace(col, r"\p{Cn}", ""), [assigned_chars]
    )
    assert len(assigned_chars) > 250_000
    assert apply(text.clean_text, [assigned_chars]) == [
        re.sub(r"[^\w\s]", "", assigned_chars).replace("\n", " ")
    ]


def test_long_text_is_tokenized_without_truncation(apply):
    long_text = "a " * 200_000 + "https://" + "x" * 200_000 + " End"
    (tokens,) = apply(text.words, [long_text])
    assert (len(tokens), tokens[-1]) == (200_001, "end")


def test_word_tokenization(check):
    check(text.words, {" A a  b": ["a", "a", "b"], "Don't\u3000É": ["dont", "é"]})
    check(text.words, {"!": [], None: None})
    check(
        text.name_words,
        {"J.Lee_x don't": ["j", "lee", "x", "don", "t"], "İz": ["i\u0307z"]},
    )


def test_chart_fields(check):
    check(
        chart_fields.id_of_uri,
        {"music:track:abc": "abc", "abc": "abc", "a:": "", None: None},
    )
    check(
        chart_fields.unquoted, {"''x \"q\" y''": "x q y", "\"'x'\"": "'x'", "NA": "NA"}
    )


def test_credits(apply, check):
    artist_lists = [
        [{"id": "y"}, {"id": "x"}, {"id": "y"}],
        [None, {"id": "x"}],
        [{"id": None}],
        [],
        None,
    ]
    data_type = "array<struct<id: string>>"
    assert apply(credits.lead_id, artist_lists, data_type) == [
        "y",
        None,
        None,
        None,
        None,
    ]
    artist_ids = apply(lambda _: credits.credited_ids("value"), artist_lists, data_type)
    assert artist_ids == [["x", "y"], ["x"], [], [], None]
    check(
        credits.credited_names,
        {"A, B, A, ": ["A", "B"], "A,B,  C": ["A,B", " C"], None: None},
    )


def test_padded_date(check):
    valid_cases = {
        "1999": date(1999, 1, 1),
        "1999-05": date(1999, 5, 1),
        "1999-05-03": date(1999, 5, 3),
    }
    invalid_inputs = [
        "junk",
        "0000",
        "1999-02-30",
        "1999-5",
        " 1999",
        "1999\n",
        "1999-05-03T00",
        "",
        None,
    ]
    check(dates.padded_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_conversion_ignores_session_time_zone_dst(check):
    check(
        dates.utc_time,
        {1_678_588_200: datetime(2023, 3, 12, 2, 30), None: None},
        "bigint",
    )
    seoul_cases = {
        1_678_555_800: "2023-03-12_02:30:00",
        0: "1970-01-01_09:00:00",
        None: None,
    }
    check(lambda col: dates.format_local_time(col, "Asia/Seoul"), seoul_cases, "bigint")


def test_week_boundaries_and_year_subtraction(apply, check):
    monday, thursday, friday, sunday = (date(2023, 6, day) for day in (19, 22, 23, 25))
    check(dates.week_start, {monday: monday, sunday: monday}, "date")
    check(dates.chart_week_end, {thursday: thursday, friday: date(2023, 6, 29)}, "date")
    assert apply(lambda _: dates.subtract_years(date(2024, 2, 29), 1), [""]) == [
        date(2023, 2, 28)
    ]


def test_only_complete_standard_json_is_valid(check):
    valid = [
        "{}",
        " [1, null]\n",
        "null",
        '"text"',
        '{"a": 1, "a": 2}',
        '{"end": false}',
    ]
    invalid = [
        "",
        "{",
        "{} x",
        "{}}",
        "{}{}",
        "[1,]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        '["\n"]',
        None,
    ]
    injection_attempts = ['{}, "more": 1', '1,"end":true}']
    check(
        payloads.is_valid_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + injection_attempts, False),
    )


def test_parse_json_array_returns_elements_as_compact_json(check):
    cases = {
        '{"a": {"b": [{\n"x": [1,\n 2]}, null]}}': ['{"x":[1,2]}', None],
        '{"a": {"b": []}}': [],
        '{"a": {"b": {}}}': None,
        '{"a": 5}': None,
        '[{"a": {"b": [1]}}]': None,
    }
    check(lambda col: payloads.parse_json_array(col, "a.b"), cases)


def test_sentiment_scores_increase_from_negative_to_positive_text(apply):
    ranked_texts = [
        "awful, the worst, I hate it",
        "so boring",
        "boring",
        "I don’t think it's good",
        "the tour starts on Monday https://love.example/best",
        "not bad",
        "No. Good!",
        "really good",
        "💜",
        "LOVE it, best song, a masterpiece",
    ]
    scores = apply(sentiment, ranked_texts)
    assert scores == sorted(set(scores))
    assert -1 < scores[0] and scores[4] == 0 and scores[-1] < 1
    assert apply(sentiment, ["", None]) == [0, None]
