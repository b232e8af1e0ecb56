"""Tests for detecting plaintext and encoded secrets. All credentials are synthetic."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard

from feedwell.llm import queries, secret_scan
from feedwell.llm.secret_scan import find_secrets, scan_text_for_secrets
from tests.llm.corpora import EDGE_CASE_DOCS, column, create_corpus_df, prose, sha256
from tests.support.compare import assert_same_rows

SECRET = "password=hunter22"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
COMPRESSORS = [gzip.compress, bz2.compress, lzma.compress, zstandard.compress]
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def b64(data: str | bytes) -> str:
    return (
        base64.b64encode(data.encode() if isinstance(data, str) else data)
        .decode()
        .rstrip("=")
    )


def percent_encode(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


ENCODED_SECRETS = {
    quote(SECRET): ["url"],
    quote(quote(quote(SECRET))): ["url"] * 3,
    "".join(f"\\u{ord(c):04x}" for c in SECRET): ["unicode"],
    "".join(chr(ord(c) + 0xFEE0) for c in SECRET): ["unicode"],
    "pass\u200bword&#61;hunter22": ["unicode"],
    b64(SECRET): ["base64"],
    b64(b64(b64(SECRET))): ["base64"] * 3,
    b64(zlib.compress(SECRET.encode())): ["base64", "zlib"],
    b64(bz2.compress(SECRET.encode())): ["base64", "bzip2"],
    percent_encode(b64(gzip.compress(quote(SECRET).encode(), mtime=0))): [
        "url",
        "base64",
        "gzip",
        "url",
    ],
}


def compute_reference_summary(text: str) -> tuple:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    counts = [
        sum(span[1] == rank for span in spans) for rank in range(len(SECRET_PATTERNS))
    ]
    return *counts, sha256(",".join(span[2] for span in sorted(spans)))


def test_spans_match_reference_on_edge_cases(spark, odd_corpus):
    expected = [
        (doc_id, *compute_reference_summary(text or ""))
        for doc_id, text, _ in EDGE_CASE_DOCS
    ]
    assert_same_rows(queries.secret_spans(spark, odd_corpus).drop("spans"), expected)


def test_encoded_secret_spans_use_original_text_offsets(spark):
    texts = [
        *(f"é😀 {encoded} fin" for encoded in ENCODED_SECRETS),
        f"{b64(prose(0))} 100%25",
    ]
    expected = [
        [("assign", 3, 3 + len(encoded), layers)]
        for encoded, layers in ENCODED_SECRETS.items()
    ]
    assert column(find_secrets(create_corpus_df(spark, texts)), "spans") == [
        *expected,
        [],
    ]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_scans_concatenated_streams_and_reports_decompression_bombs(compress):
    concatenated = b64(
        compress(prose(0).encode()) + compress(f"{SECRET} ".encode() * 50)
    )
    assert ("assign", 0, len(concatenated)) in [
        secret[:3] for secret in scan_text_for_secrets(concatenated)
    ]
    bomb = b64(compress(bytes(3_000_000)))
    assert ("opaque", 0, len(bomb)) in [
        secret[:3] for secret in scan_text_for_secrets(bomb, 1000)
    ]


def test_span_covers_only_the_secret_in_line_wrapped_base64():
    text = base64.encodebytes(f"{'.' * 111}{SECRET}3 {'.' * 90}".encode()).decode()
    [secret] = scan_text_for_secrets(text)
    assert base64.b64decode(text[secret.start : secret.end]) == f"{SECRET}3".encode()


def test_deeply_nested_encoding_is_fully_decoded():
    secrets = scan_text_for_secrets(SECRET.replace("=", f"%{'25' * 200}3D"))
    assert [len(secret.layers) for secret in secrets if secret.kind == "assign"] == [
        201
    ]


def test_scan_terminates_when_archive_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan, "_inflate", lambda decompressor, data, max_bytes: data
    )
    assert scan_text_for_secrets(b64(gzip.compress(b"anything at all", mtime=0))) == []
