"""Tests for format-based and context-based PII detection. All personal data is synthetic."""

import re

from feedwell.llm import pii, queries
from tests.llm.corpora import EDGE_CASE_DOCS, column, create_corpus_df, sha256
from tests.support.compare import assert_same_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_digits = [
        d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))
    ]
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def compute_reference_summary(text: str) -> tuple:
    spans_by_kind = {
        kind: [
            m.span() for m in re.finditer(pattern, text) if is_valid_match(kind, m[0])
        ]
        for kind, pattern in PII_PATTERNS.items()
        if kind != "email" or "@" in text
    }
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, spans in spans_by_kind.items()
        for start, end in spans
    )
    return *(len(spans_by_kind.get(kind, [])) for kind in PII_PATTERNS), sha256(
        serialized
    )


def test_spans_match_reference_on_edge_cases(spark, odd_corpus):
    rows = queries.personal_data_spans(spark, odd_corpus).collect()
    expected = [
        (doc_id, *compute_reference_summary(text or ""))
        for doc_id, text, _ in EDGE_CASE_DOCS
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    # When a card number directly follows a phone number, format-based detection misses both.
    context_spans = [row.spans for row in rows if sha256(row.spans) != row.base_sha256]
    assert context_spans == ["card:18:34,phone:0:17"]


def test_long_runs_are_searched_in_linear_time():
    assert (
        pii.find_spans_by_format(
            f"{'a' * 300_000} @ {'9' * 300_000}.1.1.1 +{'1-' * 100_000}"
        )
        == []
    )


def test_patterns_find_unseen_identifiers_over_two_hops_and_mask_them(spark, hot_keys):
    seeds = [f"ring me on +44 20 7946 09{n:02} tonight" for n in range(30)]
    first_hop = [f"ring me on 020-7946-01{n:02} tonight" for n in range(7)]
    new_pattern = [f"fax: 020-7946-01{n:02}" for n in range(7)]
    non_pii = [f"order number 99{n:06} shipped" for n in range(30)]
    second_hop = ["fax: X7946/22", "é (X7946/22)"]
    texts = [*seeds, *first_hop, *new_pattern, *second_hop, *non_pii, "", None]
    masked = column(pii.mask_pii(create_corpus_df(spark, texts)), "text")
    assert masked == [
        *["ring me on [PHONE] tonight"] * 37,
        *["fax: [PHONE]"] * 8,
        *["é ([PHONE])", *non_pii, "", None],
    ]


def test_custom_seeds_add_pii_kind_and_duplicates_add_no_pattern_support(spark):
    member_texts = [f"member id M-{n:05} renewed" for n in range(8)]
    texts = [*member_texts, *["write to a@example.com"] * 20, "write to R2-D2-77"]
    seeds_df = spark.createDataFrame(
        [(f"M-{n:05}", "member") for n in range(7)], ["value", "kind"]
    )
    spans = column(
        pii.find_personal_data(create_corpus_df(spark, texts), seeds=seeds_df), "spans"
    )
    assert (spans[7], spans[8]) == (
        [("member", 10, 17, True)],
        [("email", 9, 22, False)],
    )
    assert spans[-1] == []
