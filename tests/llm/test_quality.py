"""Tests for the quality rules and the quality classifier. All low-quality text is synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedwell.llm import queries
from feedwell.llm.quality_classifier import (
    FILTER_BYTES,
    QualityClassifier,
    split_into_chunks,
)
from feedwell.llm.quality_rules import QualityRules
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    column,
    create_corpus_df,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows


def junk(seed, words: int = 80) -> str:
    return prose(seed, words).replace(" ", "$$$ ")


def compute_reference_metrics(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < max(
        50, 2 * n_repeated
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark, odd_corpus):
    rows = queries.quality_verdicts(spark, odd_corpus).collect()
    expected = [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text, _ in EDGE_CASE_DOCS
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_rules_at_length_and_repetition_thresholds(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(25) + " a" * 25,
        make_distinct_words(25) + " a" * 26,
    ]
    result_df = QualityRules(np.zeros(8)).apply(
        create_corpus_df(spark, texts), min_log_ratio=0
    )
    assert column(result_df, "kept") == [False, True, True, False]


def test_rejects_texts_unlike_trusted_corpus_regardless_of_length(spark):
    good_texts = [prose(n, words) for n, words in enumerate([60, 400] * 20)]
    bad_texts = [junk(n, words) for n, words in enumerate([60, 400] * 3)]
    raw_df = create_corpus_df(spark, good_texts + bad_texts)
    rules = QualityRules.fit(
        create_corpus_df(spark, [prose(-n, 300) for n in range(1, 20)]), raw_df
    )
    assert column(rules.apply(raw_df), "kept") == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)


@pytest.mark.parametrize("length", [0, 3, 4, 128, 129, 253, 254, 1000])
def test_chunks_cover_every_byte_ngram(length):
    def get_ngrams(data: bytes) -> list[bytes]:
        return [data[i : i + FILTER_BYTES] for i in range(len(data) - FILTER_BYTES + 1)]

    text = prose(0, 1000)[:length]
    chunks, counts = split_into_chunks(pa.array([text, "next"]))
    actual = [
        ngram
        for chunk in chunks[: counts[0]]
        for ngram in get_ngrams(chunk.tobytes().rstrip(b"\xff"))
    ]
    assert counts[0] >= 1 and actual == get_ngrams(text.encode())


def test_classifier_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: w.shape for name, w in QualityClassifier.untrained(rng).weights.items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    chunks = split_into_chunks(pa.array([prose(1), junk(2), ""]))
    labels = np.array([1, 0, 0])

    def compute_loss(**overrides) -> float:
        probabilities = QualityClassifier(weights | overrides).probabilities(*chunks)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in QualityClassifier(weights).gradients(*chunks, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(**{name: weights[name] + step}) - compute_loss(
            **{name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4), name


def test_classifier_scores_unseen_texts_without_truncation(spark):
    texts = [*map(prose, range(40)), *map(junk, range(40, 60))]
    train_df = create_corpus_df(spark, texts, label=[1] * 40 + [0] * 20)
    model = QualityClassifier.fit(train_df, max_examples=30, steps=60)
    unseen_texts = [prose(-1), junk(-2), f"{prose(-3, 2000)} {junk(-4, 20_000)}"]
    good_score, bad_score, mostly_bad_score = column(
        model.score(create_corpus_df(spark, unseen_texts)), "score"
    )
    assert good_score > 0.9 and max(bad_score, mostly_bad_score) < 0.3
