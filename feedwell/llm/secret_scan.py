"""Detect credentials in text, including inside arbitrarily nested encodings and compression.

Each text seeds a queue of *layers*. Each layer is scanned, and any decodable content is queued
as a new layer until no new layers appear. Every layer maps its byte offsets back to code points
in the original text, so a secret is reported at the span where it can be redacted.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from feedwell.llm.tasks import Columns, annotate

# Span kind for content that exceeded the decode budget and may still contain secrets.
OPAQUE = "opaque"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
EXTRA_DECODE_BYTES = 1 << 24

# Maps each secret kind to its pattern and the minimum length of its capture group.
_FORMATS = {
    "assign": (
        re.compile(
            rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}
KINDS = tuple(_FORMATS)

_PERCENT_ESCAPE_PATTERN = re.compile(rb"%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE_PATTERN = re.compile(
    rb"""\\u[0-9A-Fa-f]{4} | \\x[0-9A-Fa-f]{2} | \\["'/]                 # escapes in source code
    | &(?:\#[0-9]{1,7} | \#[xX][0-9A-Fa-f]{1,6} | quot | apos | amp);    # character references
    | \xEF[\xBC\xBD][\x80-\xBF]                                          # full-width forms
    | \xC2\xAD | \xE2\x80[\x8B-\x8D] | \xE2\x81\xA0 | \xEF\xBB\xBF       # invisible characters""",
    re.VERBOSE,
)
_BASE64_PATTERN = re.compile(
    rb"""(?<![A-Za-z0-9+/_-])
    (?: (?:(?:[A-Za-z0-9+/]{76} | [A-Za-z0-9+/]{64}) \r?\n)++ [A-Za-z0-9+/]*+  # wrapped into lines
      | [A-Za-z0-9+/_-]{15,}+
    ) ={0,2}""",
    re.VERBOSE,
)
_PRINTABLE_PATTERN = re.compile(rb"[\x20-\x7E]{12}|\xEF[\xBC\xBD]")
# A text that does not match this contains no secrets and nothing to decode.
_PREFILTER_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|[A-Za-z0-9+/_-]{15}|%[0-9A-Fa-f]{2}"""
    r"""|\\[ux"'/]|&[#qa]|[\x{AD}\x{200B}-\x{200D}\x{2060}\x{FEFF}-\x{FF7F}]"""
)
_LAYER_BYTES = 64


class Secret(NamedTuple):
    """A secret's code point range ``[start, end)`` and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


@dataclass(frozen=True)
class _DecodedLayer:
    data: bytes
    # Maps a byte range in this layer to a byte range in the parent, or to code points at the root.
    to_parent: Callable[[int, int], tuple[int, int]]
    parent: _DecodedLayer | None = None
    encoding: str = ""

    def locate(self, kind: str, start: int, end: int) -> Secret:
        layer, encodings = self, []
        while layer:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return Secret(kind, int(start), int(end), tuple(encodings[-2::-1]))


def _root(text: str) -> _DecodedLayer:
    data = text.encode()
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)

    def to_code_points(start: int, end: int) -> tuple[int, int]:
        start_shift, end_shift = continuation_offsets.searchsorted([start + 1, end])
        return start - start_shift, end - end_shift

    return _DecodedLayer(data, to_code_points)


def _decode_percent_escape(escape: bytes) -> bytes:
    return bytes([int(escape[1:], 16)])


def _decode_unicode_escape(escape: bytes) -> bytes:
    if escape.startswith(b"\\"):
        return (
            chr(int(escape[2:], 16)).encode(errors="replace")
            if escape[2:]
            else escape[1:]
        )
    normalized = unicodedata.normalize("NFKC", html.unescape(escape.decode()))
    return "".join(c for c in normalized if unicodedata.category(c) != "Cf").encode()


def _unescape_layer(
    layer: _DecodedLayer,
    encoding: str,
    escape: re.Pattern,
    decode_escape: Callable[[bytes], bytes],
) -> Iterator[_DecodedLayer]:
    """Yield the whole layer with its escape sequences decoded, or nothing if it has none."""
    data, consumed, size = bytearray(), 0, 0
    # Start offset of each copied or decoded segment, in the new layer and in its parent.
    decoded_offsets, parent_offsets = [0], [0]
    for match in escape.finditer(layer.data):
        data += layer.data[consumed : match.start()]
        size, consumed = len(data), match.end()
        data += decode_escape(match[0])
        decoded_offsets += (size, len(data))
        parent_offsets += match.span()
    if not consumed:
        return
    decoded_offsets, parent_offsets = np.array(decoded_offsets, np.int32), np.array(
        parent_offsets, np.int32
    )

    def to_source_span(position: int) -> tuple[int, int]:
        segment = decoded_offsets.searchsorted(np.int32(position), "right") - 1
        if segment % 2:
            return parent_offsets[segment], parent_offsets[segment + 1]
        start = parent_offsets[segment] + position - decoded_offsets[segment]
        return start, start + 1

    data = bytes(data + layer.data[consumed:])
    yield _DecodedLayer(
        data,
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
        layer,
        encoding,
    )


def _base64_source_span(
    match: re.Match, skipped: int, start: int, end: int
) -> tuple[int, int]:
    """Map a range of decoded bytes to the span of base64 characters that encode it."""
    line = re.match(
        rb"([^\r\n]{64,76})(\r?\n)", match.string[match.start() : match.start() + 78]
    )
    line_width, newline_len = map(len, line.groups()) if line else (1, 0)
    first, last = skipped + 4 * start // 3, skipped + (4 * end - 1) // 3
    first, last = (
        match.start() + i + i // line_width * newline_len for i in (first, last)
    )
    return first, last + 1


def _decode_base64_layers(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Yield a layer for each base64 run that decodes to printable or compressed data.

    All four alignments are tried because other text may directly precede the encoded data.
    """
    for match in _BASE64_PATTERN.finditer(layer.data):
        encoded = match[0].translate(None, b"\r\n=")
        # Skip ordinary long words: base64 of this length has mixed case or digits.
        if encoded.isalpha() and (encoded[1:].islower() or encoded.isupper()):
            continue
        for skipped in range(4):
            aligned = encoded[
                skipped : len(encoded) - ((len(encoded) - skipped) % 4 == 1)
            ]
            data = base64.urlsafe_b64decode(aligned + b"==")
            if _PRINTABLE_PATTERN.search(data) or _COMPRESSION_MAGIC_PATTERN.match(
                data
            ):
                yield _DecodedLayer(
                    data, partial(_base64_source_span, match, skipped), layer, "base64"
                )


def _inflate(create_decompressor: Callable, data: bytes, most: int) -> bytes:
    """Decompress ``data``, stopping as soon as the output exceeds ``most`` bytes.

    Supports concatenated streams. For corrupt input, returns the output up to the error.
    """
    output = bytearray()
    stream = create_decompressor()
    chunks = deque(
        memoryview(data)[offset : offset + 128] for offset in range(0, len(data), 128)
    )
    try:
        while chunks and len(output) <= most:
            # Zstandard accepts no output limit, but a chunk this small expands to a few MB at most.
            limit = (
                ()
                if create_decompressor is _create_zstd_decompressor
                else (most + 1 - len(output),)
            )
            output += stream.decompress(chunks.popleft(), *limit)
            if stream.eof:
                chunks.appendleft(stream.unused_data)
                stream = create_decompressor()
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        pass
    return bytes(output)


def _create_zstd_decompressor():
    return zstandard.ZstdDecompressor().decompressobj()


# Magic bytes of each supported compression format.
_COMPRESSION_MAGIC_PATTERN = re.compile(
    rb"(?P<gzip>\x1F\x8B\x08)|(?P<zlib>\x78[\x01\x5E\x9C\xDA])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xFD7zXZ\x00)|(?P<zstd>\x28\xB5\x2F\xFD)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=1 << 27),
    "zstd": _create_zstd_decompressor,
}


def _decode_inner_layers(layer: _DecodedLayer, budget: int) -> Iterator[_DecodedLayer]:
    if magic := _COMPRESSION_MAGIC_PATTERN.match(layer.data):
        data = _inflate(_DECOMPRESSORS[magic.lastgroup], layer.data, budget)
        yield _DecodedLayer(
            data, lambda start, end: (0, len(layer.data)), layer, magic.lastgroup
        )
    yield from _unescape_layer(
        layer, "url", _PERCENT_ESCAPE_PATTERN, _decode_percent_escape
    )
    yield from _unescape_layer(
        layer, "unicode", _UNICODE_ESCAPE_PATTERN, _decode_unicode_escape
    )
    yield from _decode_base64_layers(layer)


def scan_text_for_secrets(
    text: str, spare_bytes: int = EXTRA_DECODE_BYTES
) -> list[Secret]:
    """Return a text's secrets sorted by start offset, each at its shallowest decoding depth."""
    root = _root(text)
    queue = deque([root])
    budget = spare_bytes + 64 * len(root.data)
    findings: dict[tuple, Secret] = {}
    seen = set()
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in _FORMATS.items():
            for match in pattern.finditer(layer.data):
                if len(match[1]) >= min_length:
                    secret = layer.locate(kind, *match.span())
                    findings.setdefault(secret[:3], secret)
        for inner in _decode_inner_layers(layer, budget):
            if not inner.data:
                continue
            layer_span = inner.locate(OPAQUE, 0, len(inner.data))
            # Deduplicate by source span and content: a repeat is a cycle or another decoding path.
            dedup_key = (
                layer_span.start,
                layer_span.end,
                xxhash.xxh3_128_digest(inner.data),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            cost = len(inner.data) + _LAYER_BYTES * len(layer_span.layers)
            if cost > budget:
                findings.setdefault(layer_span[:3], layer_span)
            else:
                queue.append(inner)
            budget = max(budget - cost, 0)
    return sorted(findings.values(), key=lambda secret: secret.start)


def _scan(texts: pa.Array, spare_bytes: int) -> Columns:
    spans = [[]] * len(texts)
    for index in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        spans[index] = scan_text_for_secrets(texts[index].as_py(), spare_bytes)
    return [spans]


def find_secrets(docs: DataFrame, spare_bytes: int = EXTRA_DECODE_BYTES) -> DataFrame:
    """Add ``spans`` for password, token or key assignments, access key ids, and long hex strings.

    Plain-text spans have empty ``layers``, and null texts have no spans. Percent and Unicode
    escapes, base64, gzip, zlib, bzip2, xz and Zstandard are decoded recursively. To guard against
    decompression bombs, a text's layers are capped at 64 times its size plus ``spare_bytes`` in
    total. Content over that budget is reported as an ``opaque`` span, never treated as clean.
    """
    return annotate(
        docs, partial(_scan, spare_bytes=spare_bytes), f"spans {SPANS_TYPE}"
    )
