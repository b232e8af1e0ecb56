"""Identify a text's language as the one whose dictionary compresses it best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from feedwell.llm.tasks import Columns, Piece, annotate, scan, share
from feedwell.llm.texts import byte_classes, hash_values, to_utf8_buffer

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_SNIPPET_BYTES = 128
# Compress in independent blocks, or a long text would match its own history, not the dictionary.
_BLOCK_BYTES = 2048
# Zstandard skips matching in the last bytes and stores a block raw unless it saves several bytes,
# so short texts would compress to the same size in every language. Zero padding fixes both, and
# the spaces let the first and last words match as whole words.
_PADDED_TEXT_TEMPLATE = b" %b " + bytes(32)
_LETTERS_ONLY_TABLE = bytes(
    byte if is_letter else ord(" ")
    for byte, is_letter in enumerate(byte_classes(rb"[A-Za-z\x80-\xFF]"))
)


def _split_into_blocks(texts: pa.Array, size: int) -> tuple[list[bytes], np.ndarray]:
    """Normalize texts to lowercase, single-spaced words. Return blocks and their text indices."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.translate(_LETTERS_ONLY_TABLE), np.uint8)
    is_extra_space = np.zeros(len(normalized) + 1, bool)
    is_extra_space[1:-1] = (normalized[1:] == ord(" ")) & (normalized[:-1] == ord(" "))
    is_extra_space[offsets] = False
    data = normalized[~is_extra_space[:-1]].tobytes()
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    blocks = [
        data[block_start : min(block_start + size, end)]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        for block_start in range(start, end, size)
    ]
    return blocks, np.repeat(np.arange(len(texts)), -(-np.diff(offsets) // size))


def _sample_snippets(batches: Iterator[Piece], num_slots: int) -> Iterator[Columns]:
    """Yield the partition's minimum-hash snippet for each (language, slot) pair."""
    samples: dict[tuple[str, int], tuple[int, bytes]] = {}
    for texts, languages in batches:
        snippets, text_indices = _split_into_blocks(texts, _SNIPPET_BYTES)
        hashes = hash_values(snippets).view(np.int64).tolist()
        snippet_languages = languages.to_numpy(zero_copy_only=False)[text_indices]
        for language, snippet_hash, snippet in zip(snippet_languages, hashes, snippets):
            key = (language, snippet_hash % num_slots)
            if key not in samples or snippet_hash < samples[key][0]:
                samples[key] = (snippet_hash, snippet)
    if samples:
        yield [*zip(*samples), *zip(*samples.values())]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    size_log = max(len(content) + _BLOCK_BYTES, 1 << 16).bit_length()
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=size_log,
        hash_log=size_log - 1,
        chain_log=size_log - 1,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one Zstandard raw-content dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        dictionary_bytes: int = 1 << 17,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Fit on ``text`` and ``lang``, skipping rows with a null language or no letters.

        Each dictionary is a hash-based sample of at most ``dictionary_bytes`` from its language's
        distinct snippets, so duplicates and partitioning do not affect the result. Exceeding
        ``max_languages`` raises ``ValueError``, since every task holds all dictionaries.
        """
        examples = examples.select("text", col("lang").cast("string")).dropna(
            subset="lang"
        )
        if examples.select("lang").distinct().count() > max_languages:
            raise ValueError(f"the examples have more than {max_languages} languages")
        num_slots = max(dictionary_bytes // _SNIPPET_BYTES, 1)
        partition_samples = scan(
            examples.where(col("text").rlike(r"\p{L}")),
            lambda batches: _sample_snippets(batches, num_slots),
            "lang string, slot int, ticket long, snippet binary",
            "lang",
        )
        samples = partition_samples.groupBy("lang", "slot").agg(
            min_by("snippet", "ticket")
        )
        snippets = defaultdict(list)
        for language, _, snippet in sorted(samples.collect()):
            snippets[language].append(snippet)
        return cls({language: b" ".join(parts) for language, parts in snippets.items()})

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, padded to at least two with no-dictionary baselines."""
        baselines = [b""] * (2 - len(self.dictionaries))
        return [
            _build_compressor(content)
            for content in [*self.dictionaries.values(), *baselines]
        ]

    def _judge(self, texts: pa.Array, min_margin: float) -> Columns:
        blocks, text_indices = _split_into_blocks(texts, _BLOCK_BYTES)
        blocks = [_PADDED_TEXT_TEMPLATE % block for block in blocks]
        sizes = np.stack(
            [
                np.bincount(
                    text_indices,
                    [len(compressor.compress(b)) for b in blocks],
                    len(texts),
                )
                for compressor in self._compressors
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letter & bool(self.dictionaries)
        languages = np.array(list(self.dictionaries) or [UNDETERMINED], object)
        best, second_best = np.sort(sizes, axis=0)[:2]
        margins = can_predict * (second_best - best) / np.maximum(second_best, 1)
        margins[sizes.argmin(axis=0) >= len(languages)] = 0
        return (
            np.where(
                can_predict,
                languages[sizes[: len(languages)].argmin(axis=0)],
                UNDETERMINED,
            ),
            can_predict / np.exp(best - sizes).sum(axis=0),
            margins,
            ~can_predict | (margins < min_margin),
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``margin`` and ``rejected`` columns.

        The margin is the fraction of bytes that the best language saves over the second best; texts
        below ``min_margin`` are rejected. The score, from 0 to 1, is the best language's softmax
        probability over negated compressed sizes. Ties are broken by language name. Texts with no
        letters get ``und`` with score 0 and are rejected, as are all texts if the model is empty.
        """
        model = share(docs, LanguageIdentifier(self.dictionaries))
        return annotate(
            docs,
            lambda texts: model.value._judge(texts, min_margin),
            "lang_pred string, score double, margin double, rejected boolean",
        )

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Drop the rows that ``identify`` rejects, leaving the rest unchanged."""
        predictions = self.identify(
            docs.select("text", struct("*").alias("row")), min_margin
        )
        return predictions.where(~col("rejected")).select("row.*")
