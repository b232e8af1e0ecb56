"""Filter texts by length, repetition and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
fitted on trusted texts and one on the raw corpus (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). Here it is averaged per n-gram and compared to a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwell.llm.tasks import Columns, Piece, annotate, share, sum_over_partitions
from feedwell.llm.texts import TokenizedTexts, as_bytes, byte_classes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Reject a text if its n-grams are on average over 20% less likely in the trusted corpus.
MIN_LOG_RATIO = float(np.log(0.8))

_REPEAT_WINDOW = 3
_SYMBOLS = b"#*$%&|<>"
# Case and runs of punctuation are strong quality signals, so the n-grams preserve both.
_TOKEN_BYTE_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, log_ratio double, kept boolean"
)


def _hash_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = TokenizedTexts.of(texts, _TOKEN_BYTE_CLASSES)
    starts, hashes = map(np.concatenate, zip(tokens.ngrams(1), tokens.ngrams(2)))
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64), tokens.owners[
        starts
    ]


def _count_buckets(pieces: Iterator[Piece], size: int) -> np.ndarray:
    counts = np.zeros(size)
    for (texts,) in pieces:
        counts += np.bincount(_hash_ngrams(texts, size)[0], minlength=size)
    return counts


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.run_starts(_REPEAT_WINDOW)
    ngram_ids = words.owners[starts]
    for offset in range(_REPEAT_WINDOW):
        keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return words.totals(is_repeated).astype(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_quality_metrics(texts: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts)
    raw = as_bytes(texts)
    n_repeated = _count_repeated_words(words)
    return (
        words.counts,
        words.totals(pc.utf8_length(words.values).to_numpy()).astype(np.int64),
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw],
        [_count_duplicate_lines(text) for text in raw],
        n_repeated,
        (words.counts < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEAT_PERCENT * words.counts),
    )


@dataclass(frozen=True)
class QualityRules:
    """A quality filter storing the trusted-to-raw log probability ratio of each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = 1 << 16,
        smoothing: float = 4.0,
    ) -> QualityRules:
        """Estimate log ratios from all n-grams in the ``text`` column of both DataFrames.

        ``smoothing`` is added to each trusted count, and proportionally to each raw count, so
        sparse buckets stay close to 0. If either DataFrame has no tokens, every log ratio is 0.
        """
        count_buckets = partial(_count_buckets, size=buckets)
        trusted_counts, raw_counts = (
            sum_over_partitions(docs, count_buckets, buckets) for docs in (trusted, raw)
        )
        expected = (
            raw_counts * trusted_counts.sum() / raw_counts.sum()
            if raw_counts.any()
            else trusted_counts
        )
        return cls(np.log(trusted_counts + smoothing) - np.log(expected + smoothing))

    def _judge(self, texts: pa.Array, min_log_ratio: float) -> Columns:
        buckets, text_indices = _hash_ngrams(texts, len(self.log_ratios))
        ngram_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        ratios = (
            np.bincount(text_indices, self.log_ratios[buckets], len(texts))
            / ngram_counts
        )
        *metrics, base_failed = _compute_quality_metrics(texts)
        return *metrics, base_failed, ratios, ~base_failed & (ratios >= min_log_ratio)

    def apply(self, docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
        """Add five quality metrics, ``base_failed``, the mean ``log_ratio`` and a ``kept`` flag.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
        the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
        line, and ``n_repeat_words`` the words in repeated trigrams. ``base_failed`` is true if
        ``n_words`` is under 50 (including null and empty texts) or over half the words are
        repeated. Any other text is kept if its ``log_ratio`` is at least ``min_log_ratio``.
        """
        model_bc = share(docs, self)
        return annotate(
            docs, lambda texts: model_bc.value._judge(texts, min_log_ratio), _SCHEMA
        )
