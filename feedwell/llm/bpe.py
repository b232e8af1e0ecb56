"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

Every prefix of a valid encoding is itself valid, so each prefix of a text has exactly one correct
last token. It is the token among the prefix's suffixes that is *compatible* with the preceding
token, meaning that no merge would have crossed their boundary (van Antwerpen and Neubeck, "So many
tokens, so little time", 2024). Encoding takes linear time even on a word of a million bytes.
"""

from __future__ import annotations

import json
import math
import re
import struct
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from feedwell.llm.tasks import Columns, annotate, prepare, share
from feedwell.llm.texts import (
    as_bytes,
    sizes_to_offsets,
    byte_classes,
    split_at_offsets,
    to_list_array,
    to_utf8_buffer,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
# These limits keep the encoder's caches under about 60 MB in total.
_REMEMBERED_WORDS = 150_000
_REMEMBERED_PAIRS = 170_000
_MAX_CACHED_WORD_LENGTH = 64
_SPACE_MARKER = "Ġ"

# Bytes in the last three classes never start whitespace; UTF-8 lead bytes that can have no class.
_CONTROL, _SPACE, _MARK, _LETTER, _NON_ASCII = range(1, 6)
_BYTE_CLASSES = byte_classes(
    rb"[\x00-\x1F]", rb" ", rb"[^A-Za-z\x80-\xFF]", rb"[A-Za-z]", rb"[^\xC2\xE1-\xE3]"
)


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(unprintable)
    }


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE vocabulary, stored in flat arrays because every task holds a copy.

    Attributes:
        spellings: The bytes of each token id, plus a trailing empty entry for out-of-range ids.
        alphabet: The ids of the single-byte tokens.
        merges: The (merged, left, right) token ids of each merge, in rank order.
        specials: The id of each special token.
    """

    spellings: pa.Array
    alphabet: list[int]
    merges: np.ndarray
    specials: Mapping[str, int]

    @classmethod
    def of(
        cls,
        ids: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        specials: Mapping[str, int],
    ) -> Vocabulary:
        """Build a vocabulary from tokens and merges as they appear in a vocabulary file."""
        char_to_byte = _unicode_to_bytes()
        regular_tokens = ids.keys() - specials.keys()
        by_id = {
            ids[token]: bytes(map(char_to_byte.get, token)) for token in regular_tokens
        }
        by_id |= {token_id: token.encode() for token, token_id in specials.items()}
        tokens = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.large_binary()
        )
        merge_ids = np.array(
            [(ids[a + b], ids[a], ids[b]) for a, b in merges], np.int64
        )
        return cls(
            tokens,
            [ids[char] for char in char_to_byte],
            merge_ids.reshape(-1, 3),
            specials,
        )

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizers`` file, rejecting options that this encoder does not support."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or spec["normalizer"]
            or any(map(model.get, unsupported))
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or not _unicode_to_bytes().keys() <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        if len({left + right for left, right in merges}) < len(merges):
            raise ValueError(f"{path} makes a token by more than one merge")
        return cls.of(
            model["vocab"], merges, {token["content"]: token["id"] for token in added}
        )

    def __reduce__(self):
        return Vocabulary, (self.spellings, self.alphabet, self.merges, self.specials)

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, built once per process."""
        return Encoder(self)

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> list[str]:
        """Decode flattened token ids into one string per row, as delimited by ``row_offsets``."""
        indices = np.minimum(ids.astype(np.uint64), len(self.spellings) - 1)
        data, offsets = to_utf8_buffer(self.spellings.take(indices))
        return [
            text.decode(errors="replace")
            for text in as_bytes(split_at_offsets(data, offsets[row_offsets]))
        ]


class Encoder:
    """Encodes texts as token ids, packed as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        merged, lefts, rights = vocabulary.merges.T
        # Merge rank, left id and right id of each token. Single-byte tokens have -1.
        merge_table = np.full((3, len(vocabulary.spellings)), -1, np.intc)
        merge_table[:, merged] = np.arange(len(merged)), lefts, rights
        self._made_at, self._lefts, self._rights = (
            array("i", row.tobytes()) for row in merge_table
        )
        self._ranks = {
            pair: rank for rank, pair in enumerate((lefts << 32 | rights).tolist())
        }
        self._lengths = pc.binary_length(vocabulary.spellings).to_numpy().tolist()

        byte_to_char = {byte: char for char, byte in _unicode_to_bytes().items()}
        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in filter(
            self._is_reachable, [*vocabulary.alphabet, *merged.tolist()]
        ):
            token_text = vocabulary.spellings[token].as_py().decode("latin-1")
            self._suffixes.add_word(token_text.translate(byte_to_char), token)
        self._suffixes.make_automaton()

        self._specials = {token.encode(): i for token, i in vocabulary.specials.items()}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        # Use the library's pre-tokenizer: what counts as a letter depends on the Unicode version.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        # Use plain dicts: a cache decorator on a method would prevent garbage collection of self.
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._verdicts: dict[int, bool] = {}

    def _is_reachable(self, token: int) -> bool:
        """Return whether applying the merges to the token's own bytes produces that token."""
        rank = self._made_at[token]
        left = self._lefts[token]
        right = self._rights[token]
        if rank < 0:
            return True
        parts_reachable = self._is_reachable(left) and self._is_reachable(right)
        return parts_reachable and self._compatible(left, right, until=rank)

    def _compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes their merges in reverse order, checking each pair adjacent to the boundary.
        """
        pair_ranks = self._ranks
        token_ranks = self._made_at
        while pair_ranks.get(left << 32 | right, until) >= until:
            left_rank = token_ranks[left]
            right_rank = token_ranks[right]
            if left_rank > right_rank:
                left, until = self._rights[left], left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply leftmost first, so a merge across the boundary wins a tie.
                right, until = self._lefts[right], right_rank + 1
            else:
                return True
        return False

    def tokens(self, pre_token: str) -> list[int]:
        """Return the token ids of a pre-token written in the byte-level alphabet."""
        # One entry per prefix, indexed by end position. The automaton yields longest suffix first.
        last_tokens = []
        back_pointers = []
        prefix_end = -1
        for end, token in self._suffixes.iter(pre_token):
            if end <= prefix_end:
                continue
            length = self._lengths[token]
            if length <= end:
                prev_token = last_tokens[end - length]
                if (
                    is_compatible := self._verdicts.get(
                        pair := prev_token << 32 | token
                    )
                ) is None:
                    is_compatible = self._verdicts[pair] = self._compatible(
                        prev_token, token
                    )
                if not is_compatible:
                    continue
            last_tokens.append(token)
            back_pointers.append(end - length)
            prefix_end = end
        ids = []
        while prefix_end >= 0:
            ids.append(last_tokens[prefix_end])
            prefix_end = back_pointers[prefix_end]
        return ids[::-1]

    def _encode(self, word: bytes) -> bytes:
        if word in self._specials:
            ids = [self._specials[word]]
        elif word.removeprefix(b" ").isalpha():
            ids = self.tokens(word.decode().replace(" ", _SPACE_MARKER))
        else:
            ids = [
                token
                for piece, _ in self._split(word.decode())
                for token in self.tokens(piece)
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _recall(self, word: bytes) -> bytes:
        encoded = self._older.get(word) or self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._recent[word] = encoded
        return encoded

    def _forget_the_unused(self) -> None:
        if len(self._recent) > _REMEMBERED_WORDS:
            self._older, self._recent = self._recent, {}
        if len(self._verdicts) > _REMEMBERED_PAIRS:
            self._verdicts.clear()

    def _borders(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Find safe splits: before a word's space, after its letters and around special tokens."""
        classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        current, following = classes[:-1], classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (current == _SPACE) & (following >= _MARK)
        ends = offsets.tolist()
        special_spans = [
            m.span()
            for a, b in pairwise(ends)
            for m in self._special.finditer(data, a, b)
        ]
        # Do not split whitespace at the end of a text or before a special token.
        is_boundary[np.array([*ends, *(start for start, _ in special_spans)]) - 1] = (
            False
        )
        is_boundary[1:-1] |= (
            (current == _LETTER) & (following <= _MARK) & (following != 0)
        )
        for start, end in special_spans:
            is_boundary[start:end] = False
            ends += start, end
        is_boundary[ends] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        data, offsets = to_utf8_buffer(texts)
        boundaries = self._borders(data, offsets)
        words = split_at_offsets(data, boundaries).dictionary_encode()
        self._forget_the_unused()
        encoded = [
            self._recent.get(w) or self._recall(w) for w in as_bytes(words.dictionary)
        ]
        packed, word_offsets = to_utf8_buffer(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return split_at_offsets(
            packed, word_offsets[np.searchsorted(boundaries, offsets)]
        )


def _unpack_token_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and row offsets of a list or packed binary array."""
    if pa.types.is_list(ids.type):
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return ids.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
    data, offsets = to_utf8_buffer(ids.fill_null(b""))
    if np.any(offsets % _TOKEN_ID_DTYPE.itemsize):
        raise ValueError("packed ids take four bytes each")
    return np.frombuffer(data, _TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    read_back: bool = False,
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns that exactly match the ``tokenizers`` library's output.

    No tokens are added or truncated, null text yields no tokens, and special tokens in the text
    map to their ids. With ``packed``, ids are binary (four little-endian bytes each) instead of an
    array. ``read_back`` also adds the output of ``decode`` without a second round trip to Python.
    """
    shared_vocab = share(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        encoded = shared_vocab.value.encoder.encode(texts)
        ids, row_offsets = _unpack_token_ids(encoded)
        columns = [
            encoded if packed else to_list_array(row_offsets, ids),
            np.diff(row_offsets),
        ]
        return (
            [*columns, shared_vocab.value.decode(ids, row_offsets)]
            if read_back
            else columns
        )

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return annotate(
        docs, encode_batch, f"{schema}, decoded string" if read_back else schema
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` (array or packed binary) into a ``decoded`` column, keeping special tokens.

    Null and unknown ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    prepare(rows.sparkSession)
    shared_vocab = share(rows, vocabulary)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(shared_vocab.value.decode(*_unpack_token_ids(ids)), pa.string())

    return rows.withColumn("decoded", decode_batch("ids"))
