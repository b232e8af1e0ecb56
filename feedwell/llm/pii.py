"""Detect PII by format, then infer more from the context around known values.

Values with a verifiable format are the seeds. The words around each identifier-like value are its
context *patterns*, and patterns and values form a bipartite graph. A pattern is trusted if most of
its values are known to be of one kind. That kind propagates to its other values, which may in turn
support further patterns (Agichtein and Gravano, "Snowball", 2000).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from feedwell.llm.tasks import (
    Columns,
    Piece,
    annotate,
    join_findings,
    document_key,
    scan,
    unused_column_name,
)
from feedwell.operators.frames import broadcast_if_small
from feedwell.operators.skew import HotKeys, lookup_join, skew_join
from feedwell.session import run_with_row_count, run_with_metrics, spill

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, inferred: boolean>>"


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``inferred`` spans were not detected by format."""

    kind: str
    start: int
    end: int
    inferred: bool


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_valid_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. (*SKIP) is only there to keep the search linear.
_FORMATS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda v: 9 <= len(_extract_digits(v)) <= 15,
    ),
}
KINDS = tuple(_FORMATS)

_IDENTIFIER_PATTERN = regex.compile(
    r"""(?<![\w.@/+-])(?:
        [\w.+-]++\ ?[\[(]at[\])]\ ?[\w-]++(?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)+  # spelled-out mail
      | \+?\(?\d{1,5}(?:[\ ().-]{1,2}\d{2,7}){1,5}(?![.@/+-]?\w)                  # groups of digits
      | (?=(?:[^\W\d]|[./+-])*+[\d@])[\w.@/+-]*\w                                 # code or handle
    )""",
    regex.VERBOSE,
)
_SHORTEST_IDENTIFIER, _LONGEST_IDENTIFIER = 6, 254
# Every format match and every identifier contains a digit, an @ or a spelled-out "at".
_PREFILTER_PATTERN = r"[\p{Nd}@]|[\[(]at[\])]"

_CONTEXT_CHARACTERS = 64
_CONTEXT_WORD_PATTERN = regex.compile(r"\w+|[:=]")
# Number of words (before, after) the value in each context pattern.
_CONTEXT_WINDOW_SIZES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.tolist(), texts.take(indices).to_pylist())


def find_spans_by_format(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    return [
        Span(kind, *match.span(), False)
        for kind, (pattern, is_valid) in _FORMATS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _seed_kind(value: str) -> str | None:
    for kind, (pattern, is_valid) in _FORMATS.items():
        if pattern.fullmatch(value) and is_valid(value):
            return kind
    return None


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    def tokenize(context: str) -> list[str]:
        words = _CONTEXT_WORD_PATTERN.findall(context.lower())
        return ["0" if any(map(str.isdigit, word)) else word for word in words]

    before = tokenize(text[max(start - _CONTEXT_CHARACTERS, 0) : start])
    after = tokenize(text[end : end + _CONTEXT_CHARACTERS])
    return [
        " ".join([*before[len(before) - n_before :], "<>", *after[:n_after]])
        for n_before, n_after in _CONTEXT_WINDOW_SIZES
        if n_before <= len(before) and n_after <= len(after)
    ]


def _extract_mentions(pieces: Iterator[Piece]) -> Iterator[Columns]:
    for texts, keys in pieces:
        rows = []
        for index, text in _iter_candidate_texts(texts):
            uncovered = bytearray(b"\1") * len(text)
            for span in find_spans_by_format(text):
                uncovered[span.start : span.end] = bytes(span.end - span.start)
            key = keys[index].as_py()
            for match in _IDENTIFIER_PATTERN.finditer(text):
                value, (start, end) = match[0], match.span()
                if _SHORTEST_IDENTIFIER <= len(value) <= _LONGEST_IDENTIFIER:
                    patterns = _extract_context_patterns(text, start, end)
                    missed = any(uncovered[start:end])
                    rows.append(
                        (key, start, end, missed, value, _seed_kind(value), patterns)
                    )
        if rows:
            yield list(zip(*rows))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract each identifier-like ``value`` with its ``patterns`` and, for seeds, its ``kind``.

    An identifier has 6 to 254 characters and contains a digit, an ``@`` or a spelled-out ``[at]``.
    ``missed`` is true unless spans detected by format fully cover it.
    """
    schema = (
        "key string, start int, end int, missed boolean,"
        " value string, kind string, patterns array<string>"
    )
    return scan(docs, _extract_mentions, schema, document_key())


def bootstrap_pii_values(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    min_support: int = 5,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return each PII ``value`` in materialised mentions, with its ``kind`` and ``confidence``.

    ``seeds`` can supply extra values and kinds, such as known customer numbers. A pattern's
    confidence is the summed confidence of its distinct values of one kind, divided by
    ``degree + 1``, where the degree counts all its values. A pattern that reaches
    ``min_confidence`` with at least ``min_support`` known values is trusted and propagates its
    confidence to its other values. Ties go to the kind that sorts last. Iteration stops when no
    new value is added.
    """
    labelled = mentions.select("value", "kind")
    if seeds is not None:
        labelled = labelled.union(seeds.select(col("value").cast("string"), "kind"))
    labelled = labelled.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    seed_values, seed_count = run_with_row_count(
        spill, labelled.withColumn("confidence", lit(1.0))
    )

    edges = mentions.select("value", explode("patterns").alias("pattern")).distinct()
    edges, edge_count = run_with_row_count(spill, edges)
    # A pattern needs more than min_support values to be able to infer a new one.
    degrees = edges.groupBy("pattern").agg(count("*").alias("degree"))
    eligible = degrees.where(col("degree") > min_support)
    edges, edge_count = run_with_row_count(
        spill, skew_join(edges, eligible, ["pattern"], row_count=edge_count)
    )
    hot_values = HotKeys.find(edges, ["value"], edge_count)
    hot_patterns = HotKeys.find(edges, ["pattern"], edge_count)

    known, known_count = seed_values, seed_count
    while True:
        labelled_edges = hot_values.join(
            edges, broadcast_if_small(known, known_count), ["value"]
        )
        pattern_stats = labelled_edges.groupBy("pattern", "kind").agg(
            count("*").alias("support"),
            F.round(F.sum("confidence") / (F.max("degree") + 1), 9).alias("confidence"),
        )
        trusted_patterns = pattern_stats.where(
            (col("support") >= min_support) & (col("confidence") >= min_confidence)
        )
        candidates = hot_patterns.join(edges, trusted_patterns, ["pattern"]).select(
            *known.columns
        )
        best = F.max(struct("confidence", "kind")).alias("best")
        merged = candidates.union(known).groupBy("value").agg(best)
        known, updated_count = run_with_row_count(
            spill, merged.select("value", "best.kind", "best.confidence")
        )
        if updated_count == known_count:
            return known
        known_count = updated_count


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_or_mask_batch(texts: pa.Array, inferred: pa.Array, mask: bool) -> Columns:
    """Return each text's spans or, if ``mask`` is set, the masked text (None if it has no PII)."""
    results = [None if mask else []] * len(texts)
    for index, text in _iter_candidate_texts(texts):
        inferred_spans = [
            Span(**span, inferred=True) for span in inferred[index].as_py() or ()
        ]
        if spans := sorted(
            find_spans_by_format(text) + inferred_spans, key=lambda span: span.start
        ):
            results[index] = _mask_spans(text, spans) if mask else spans
    return [results]


def _detect_or_mask_pii(
    docs: DataFrame, schema: str, mask: bool, **settings
) -> DataFrame:
    mentions = spill(find_mentions(docs))
    pii_values = bootstrap_pii_values(mentions, **settings)
    missed = mentions.where("missed").select("key", "start", "end", "value")
    matched = lookup_join(missed, pii_values, pii_values.count(), ["value"])

    spans_col = unused_column_name(docs)
    spans = sort_array(collect_set(struct("start", "end", "kind"))).alias(spans_col)
    inferred, metrics = run_with_metrics(
        spill, matched.groupBy("key").agg(spans), all=F.sum(size(spans_col))
    )
    joined = join_findings(docs, document_key(), inferred, metrics["all"] or 0, "left")
    return annotate(
        joined, partial(_detect_or_mask_batch, mask=mask), schema, spans_col
    ).drop(spans_col)


def find_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """Add a ``spans`` column of PII detected by format or inferred from context, sorted by start.

    An inferred value is flagged wherever it occurs in the corpus. Spans of different kinds may
    overlap, and a null text has none. ``settings`` are passed to ``bootstrap_pii_values``.
    """
    return _detect_or_mask_pii(docs, f"spans {SPANS_TYPE}", mask=False, **settings)


def mask_pii(docs: DataFrame, **settings) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. No rows are dropped, and null texts
    and texts without PII are unchanged.
    """
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    masked = _detect_or_mask_pii(rows, "masked string", mask=True, **settings)
    updated_row = col("row").withField("text", coalesce("masked", "text"))
    return masked.select(updated_row.alias("row")).select("row.*")
