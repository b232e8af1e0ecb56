"""Vectorized text processing on flat arrays, so tasks loop over distinct words at most."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

# Matches the seed of Spark's xxhash64, so Spark SQL gives the same hash for the same string.
_HASH_SEED = 42
# 2 ** 64 divided by the golden ratio, the standard multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0 for a separator."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(_HASH_SEED)), np.uint64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Yield slices with a total size of up to ``most``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened in order. Text ``i`` starts at ``bounds[i]``."""

    values: pa.Array
    bounds: np.ndarray
    # Byte offsets of each word in the buffer from ``to_utf8_buffer(texts)``.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, classes: bytes = NON_WHITESPACE) -> TokenizedTexts:
        """Tokenize texts into words: maximal runs of bytes of one class (see ``byte_classes``)."""
        data, offsets = to_utf8_buffer(texts)
        class_ids = np.frombuffer(data.translate(classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[offsets] = True
        in_word = class_ids != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        values = split_at_offsets(
            np.frombuffer(data, np.uint8)[in_word], sizes_to_offsets(ends - starts)
        )
        return cls(
            values.view(pa.large_string()),
            np.searchsorted(starts, offsets),
            starts,
            ends,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's hash."""
        return hash_values(as_bytes(self.vocabulary))[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of each n-gram of ``length`` words within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(end_text_indices == self.owners[: len(end_text_indices)])

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of ``length`` words."""
        starts = self.run_starts(length)
        hashes = self.hashes[starts]
        for step in range(1, length):
            hashes = (
                hashes ^ (hashes >> np.uint64(32))
            ) * _HASH_MULTIPLIER + self.hashes[starts + step]
        return starts, hashes
