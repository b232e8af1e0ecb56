"""Unit tests for column functions. The malformed inputs are synthetic."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, when

from feedwell.feeds import POSTS
from feedwell.functions import json_text, numbers, text, times, urls
from feedwell.functions.binding import bind_once
from feedwell.functions.json_text import JsonValue
from tests.support import awkward, by_hand
from tests.support.rows import evaluate

# Each Hypothesis example triggers a Spark job, so test a batch of values per example.
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)

json_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,30})(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
).map(by_hand.JsonNumber)
tricky_text = st.text('ab1-.e"\\,]}:\né😀 \ufdd0oczkv', max_size=8)
json_values = st.recursive(
    st.none() | st.booleans() | json_numbers | tricky_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(tricky_text, children, max_size=3),
    max_leaves=6,
)


def assert_maps(spark, column_fn, expected: dict):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def parse_json_root(column):
    return JsonValue(json_text.parse_variants(column))


def as_post(column):
    parsed = json_text.parse_string_fields(column, POSTS.fields)
    return bind_once(parsed, lambda post: json_text.as_text(post, POSTS.fields))


def test_int_value_truncates_decimals_and_rejects_invalid_input(spark):
    valid_cases = {
        "12.75": 12,
        " 4 ": 4,
        "-0.9": 0,
        "+007": 7,
        "5.": 5,
        "2147483647.9": 2**31 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["1e3", "NaN", "", ".5", "2147483648", "٣", "\xa04", "1 2", None]
    )
    assert_maps(spark, numbers.int_value, valid_cases | invalid_cases)


@batch_settings
@given(
    st.lists(st.text(" \t\x0b+-.019eEdfNanIi", max_size=6), min_size=150, max_size=200)
)
def test_number_parsing_matches_python_reference(spark, texts):
    texts = texts + awkward.NUMBERS
    values = evaluate(
        spark, lambda t: when(numbers.is_number(t), numbers.to_double(t)), texts
    )
    assert list(map(repr, values)) == [repr(by_hand.number(t)) for t in texts]
    assert evaluate(spark, numbers.int_value, texts) == list(
        map(by_hand.int_value, texts)
    )


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (
            times.plain_time,
            "2024-02-29 23:30:00",
            ["2025-02-29 23:30:00", "2024-2-29 23:30:00"],
        ),
        (
            times.iso_time,
            "2024-02-29T23:30:00Z",
            ["2024-02-29T23:30:00", "2100-01-01T00:00:00Z"],
        ),
        (
            times.log_time,
            "01/Mar/2024:01:00:00 +0130",
            ["01/Mar/2024:01:00:00 +1801", "", None],
        ),
    ],
)
def test_timestamp_parsing_requires_valid_value_and_exact_format(
    spark, read, good, bad
):
    assert_maps(
        spark,
        read,
        {good: datetime(2024, 2, 29, 23, 30, tzinfo=UTC)} | dict.fromkeys(bad),
    )


def test_day_and_week_boundaries_use_utc(spark):
    def get_week_start(column):
        return times.week_start(times.utc_date(times.plain_time(column)))

    expected = {
        "2025-03-09 23:59:59": date(2025, 3, 3),
        "2025-03-10 00:00:00": date(2025, 3, 10),
    }
    assert_maps(spark, get_week_start, expected)


def test_strip_removes_unicode_whitespace_in_linear_time(spark):
    long_text = "a" + " " * 500_000 + "b"
    assert_maps(
        spark,
        text.strip,
        {"\t\xa0a b\u2003\x85": "a b", f" {long_text} ": long_text, " ": ""},
    )


def test_extract_query_param_returns_first_occurrence(spark):
    expected = {
        "/s?q=1&q=2": "1",
        "/s?faq=1&q=2": "2",
        "/s?x=?q=1": "",
        "/s&q=1": "",
        "/s?q=&q=2": "",
    }
    assert_maps(spark, lambda url: urls.extract_query_param(url, "q"), expected)


def test_form_decode_rejects_malformed_escapes_and_invalid_utf8(spark):
    valid_cases = {
        "a+b%2B": "a b+",
        "%c3%a9é": "éé",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
    }
    invalid_cases = dict.fromkeys(
        ["a%", "%+1", "%G0", "%FF", "%C3x", "%ED%A0%80", "%C3%EF%BF%BD"]
    )
    assert_maps(spark, urls.form_decode, valid_cases | invalid_cases)


@batch_settings
@given(st.lists(json_values, min_size=30, max_size=40))
def test_json_round_trip_preserves_number_literals(spark, values):
    texts = list(map(by_hand.canonical, values))
    results = evaluate(spark, lambda column: parse_json_root(column).json(), texts)
    assert [by_hand.canonical(by_hand.parse(result)) for result in results] == texts


def test_json_validation_matches_standard_library(spark):
    rng = random.Random(0)
    record = '{"a": "x\\n\\u00e9", "b": [1, -2.5e3, {"c": null}], "d": {"e": "f"}, "g": true}'

    def mutate(document: str) -> str:
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(document) + 1)
            insertion = "".join(
                rng.choices("[]{},:\"\\ 01-.e\t\x0c'/", k=rng.randint(0, 2))
            )
            document = (
                document[:start] + insertion + document[start + rng.randint(0, 2) :]
            )
        return document

    def try_parse(payload):
        try:
            return [by_hand.parse(payload)]
        except ValueError:
            return None

    documents = [record, f'[{record}, "s", 1]', '"s"', "10", "null", "[]", "{}"]
    texts = list({mutate(document) for document in documents for _ in range(3000)})
    texts += [
        payload for payload in awkward.MALFORMED_MESSAGES if isinstance(payload, str)
    ]
    texts += [*awkward.MALFORMED_JSON_FILES, "[NaN]"]
    validity = evaluate(spark, json_text.is_valid, texts)
    sizes = evaluate(
        spark, lambda column: array_size(json_text.array_elements(column)), texts
    )
    key_lists = evaluate(spark, json_text.object_keys, texts)
    for payload, is_valid, size, keys in zip(texts, validity, sizes, key_lists):
        value = try_parse(payload)
        assert is_valid == (value is not None), payload
        assert size == (
            len(value[0]) if value and isinstance(value[0], list) else None
        ), payload
        distinct_keys = keys and list(dict.fromkeys(keys))
        assert distinct_keys == (
            list(*value) if value and isinstance(*value, dict) else None
        ), payload


def test_json_fields_are_extracted_as_strings(spark):
    cases = {
        "1.50": "1.50",
        "1e3": "1e3",
        "-0": "-0",
        "12345678.5": "12345678.5",
        "true": "true",
    }
    cases |= {'"a\\"1"': 'a"1', "null": None, '[1.0, "2"]': '[1.0,"2"]'}
    expected = {f'{{"text": {literal}}}': value for literal, value in cases.items()}
    assert_maps(
        spark, lambda column: as_post(column)["text"], expected | {'{"TEXT": 1}': None}
    )


def test_duplicate_json_key_uses_last_value(spark):
    def get_first_post_text(column):
        return as_post(json_text.array_elements(column)[0])["text"]

    record = '{"text": "first", "text": "last"}'
    assert_maps(
        spark, lambda column: json_text.object_keys(column)[0], {record: "text"}
    )
    assert_maps(spark, lambda column: as_post(column)["text"], {record: "last"})
    assert_maps(spark, get_first_post_text, {f"[{record}]": "last"})


def test_type_mismatch_does_not_affect_other_fields(spark):
    posts = [
        '{"text": "a", "hashtags": "[1]", "reactions": [{"likes": 1}]}',
        '{"text": 5, "hashtags": ["x", null, 1.10], "reactions": {"likes": 1E2}}',
    ]
    first, second = evaluate(spark, as_post, posts)
    assert (first["text"], first["hashtags"], first["reactions"]) == ("a", None, None)
    assert (second["text"], second["hashtags"]) == ("5", ["x", None, "1.10"])
    assert second["reactions"] == {"likes": "1E2", "shares": None, "comments": None}


def test_large_json_is_parsed_without_truncation(spark):
    long_text = 'say "1", \\ ' * 2_000_000
    document = json.dumps(
        {"text": long_text, "hashtags": ["t"] * 100_000, "post_id": 1.25}
    )
    assert evaluate(spark, json_text.object_keys, [document]) == [
        ["text", "hashtags", "post_id"]
    ]
    [post] = evaluate(spark, as_post, [document])
    assert post["text"] == long_text
    assert (len(post["hashtags"]), post["post_id"]) == (100_000, "1.25")
