"""Tests for the GRU's numerical correctness and for token counts against a reference implementation."""

import math
import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from feedwell.llm import gru, language_model, queries, tasks
from feedwell.llm.gru import EOS_TOKEN_ID, GRUNetwork
from feedwell.llm.language_model import CommonWords, LanguageModel
from feedwell.llm.learning import Adam
from feedwell.operators.skew import SALT, HotKeys
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    in_fold,
    lower,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_network = GRUNetwork.unigram(np.ones(9), hidden=5, seed=0)
    return GRUNetwork(
        {
            name: rng.normal(0, 0.5, w.shape)
            for name, w in initial_network.weights.items()
        }
    )


def compute_log_likelihoods(network: GRUNetwork, *texts: list[int]) -> np.ndarray:
    ids = np.concatenate([[*text, EOS_TOKEN_ID] for text in texts])
    return network.log_likelihoods(ids, np.array([len(text) + 1 for text in texts]))


def compute_unigram_scores(train_texts, texts) -> list[tuple]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_on_whitespace(lower(text)), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    freqs_per_text = [
        [counts[token] for token in [*split_on_whitespace(lower(text)), None]]
        for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            sum(math.log10((c + 1) / smoothed_total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def test_gradients_match_finite_differences_of_the_likelihood(network):
    texts = [[3, 8], [5, 1], [7, 7, 2, 4]]
    targets = np.array(
        [[3, 8, EOS_TOKEN_ID, 5, 1, EOS_TOKEN_ID], [7, 7, 2, 4, EOS_TOKEN_ID, -1]]
    ).T
    inputs = np.vstack([[EOS_TOKEN_ID, EOS_TOKEN_ID], targets[:-1]])
    gradients, _ = network.gradients(inputs, targets, network.start(2))
    for name, weights in network.weights.items():
        step = np.random.default_rng(1).normal(0, 1e-6, weights.shape)
        net_plus, net_minus = (
            GRUNetwork(network.weights | {name: weights + s}) for s in (step, -step)
        )
        loss_delta = (
            compute_log_likelihoods(net_minus, *texts).sum()
            - compute_log_likelihoods(net_plus, *texts).sum()
        )
        assert loss_delta == pytest.approx(
            2 * (gradients[name] * step).sum(), rel=1e-4
        ), name


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    texts = [[1, 2, 3] * 20, [], [4], [8, 7] * 9]
    individual_scores = [compute_log_likelihoods(network, text)[0] for text in texts]
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    assert compute_log_likelihoods(network, *texts) == pytest.approx(individual_scores)


def test_factored_softmax_sums_to_one(network):
    losses = gru._FactoredSoftmax(
        network.weights, np.full((9, 5), 0.3), np.arange(9)
    ).losses
    assert np.exp(-losses).sum() == pytest.approx(1)


def test_network_learns_dependency_on_earlier_token():
    network = GRUNetwork.unigram(np.ones(6), hidden=8, seed=0)
    sequences = np.array([[2, 1, 1, 4, EOS_TOKEN_ID], [3, 1, 1, 5, EOS_TOKEN_ID]])
    ids = sequences[np.random.default_rng(0).integers(2, size=1000)]
    optimizer = Adam(network.weights)
    for _ in range(8):
        network.learn(ids.ravel(), optimizer, 0.03)
    correct_score, incorrect_score = compute_log_likelihoods(
        network, [2, 1, 1, 4], [2, 1, 1, 5]
    )
    assert correct_score > math.log(0.3) and incorrect_score < math.log(0.05)


def test_unigram_scores_match_reference_on_edge_cases(spark, odd_corpus):
    train_texts = [
        text for doc_id, text, _ in EDGE_CASE_DOCS if not in_fold(doc_id, 2, 7)
    ]
    scores = compute_unigram_scores(
        train_texts, [text for _, text, _ in EDGE_CASE_DOCS]
    )
    expected = [
        (doc[0], in_fold(doc[0], 2, 7), *row)
        for doc, row in zip(EDGE_CASE_DOCS, scores)
    ]
    rows = queries.text_likelihoods(spark, odd_corpus).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_words_outside_common_vocabulary_are_scored_via_join(spark, hot_keys):
    train_texts = [prose(n) for n in range(20)]
    texts = [*[f"new {prose(-1)}"] * 9, None]
    model = LanguageModel.fit(
        create_corpus_df(spark, train_texts), 6, phases=0, common_words=9
    )
    rows = model.score(create_corpus_df(spark, texts)).orderBy("doc_id").collect()
    actual = [
        (row.n_tokens, row.n_known, model.tokens, row.unigram_score) for row in rows
    ]
    assert_same_rows(actual, compute_unigram_scores(train_texts, texts))
    # An untrained network combined with the rare-word probabilities approximates the unigram model.
    assert rows[0].score == pytest.approx(rows[0].unigram_score, rel=0.02)


def test_training_keeps_logits_in_memory_for_one_softmax_at_a_time():
    network = GRUNetwork.unigram(np.ones(4096), hidden=2, seed=0)
    ids = np.random.default_rng(0).integers(4096, size=(17, 512))
    tracemalloc.start()
    try:
        network.gradients(ids[:-1], ids[1:], network.start(512))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < np.empty((2, 64, 16, 512), np.float32).nbytes


def test_padding_has_zero_loss_and_gradient(network):
    states = np.random.default_rng(0).normal(size=(5, 5))
    targets = np.array([-1, 8, 0, -1, 4])
    token_mask = targets >= 0
    padded = gru._FactoredSoftmax(network.weights, states, targets)
    unpadded = gru._FactoredSoftmax(
        network.weights, states[token_mask], targets[token_mask]
    )
    for actual, expected in zip(
        *((p.losses, p.gradients()[1]) for p in (padded, unpadded))
    ):
        assert (
            actual[token_mask] == pytest.approx(expected)
            and not actual[~token_mask].any()
        )


def test_tokenize_splits_on_ascii_whitespace_only():
    texts = ["", " \t", " A  b\r\n", "É\u00a0\u2003b"]
    texts += [f"{c}a{c}b{c}" for c in map(chr, range(256))]
    expected = [split_on_whitespace(lower(text)) for text in texts]
    words, sizes = language_model._tokenize(pa.array(["cut off", *texts])[1:])
    assert words.to_pylist() == [word for text_words in expected for word in text_words]
    assert sizes.tolist() == [len(text_words) for text_words in expected]


@pytest.mark.parametrize("most_bytes, rows", [(1, 4), (1000, 3)])
def test_word_counts_are_aggregated_across_batches_up_to_byte_limit(
    monkeypatch, most_bytes, rows
):
    monkeypatch.setattr(language_model, "_COUNTED_BYTES", most_bytes)
    batches = language_model._count_words(
        [pa.array([text])] for text in ("a b A", "", "c a")
    )
    pairs = [
        pair
        for batch in batches
        for pair in zip(*(column.to_pylist() for column in batch))
    ]
    assert len(pairs) == rows
    assert sum((Counter({word: n}) for word, n in pairs), Counter()) == {
        "a": 3,
        "b": 1,
        "c": 1,
    }


def test_training_and_scoring_use_same_token_ids():
    common_words = CommonWords(
        pa.array(["a", "b", "c"], pa.large_string()), np.array([9, 5, 2]), 2
    )
    texts = pa.array(["B c", "", "d a"])
    assert common_words.ids(texts).tolist() == [
        3,
        1,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        1,
        2,
        EOS_TOKEN_ID,
    ]
    assert common_words.read(texts)[-1].tolist() == common_words.ids(texts).tolist()


def test_sum_over_partitions_emits_few_intermediate_rows(spark):
    vector = np.arange(1000.0) * (np.arange(1000) // 200 != 1)
    scan_results = []
    original_scan = tasks.scan

    def scan_spy(*args, **kwargs):
        scan_results.append(original_scan(*args, **kwargs))
        return scan_results[-1]

    def scale_by_row_count(batches):
        return vector * sum(len(texts) for (texts,) in batches)

    with patch.object(tasks, "scan", scan_spy):
        total = tasks.sum_over_partitions(
            create_corpus_df(spark, list("abc")).repartition(4),
            scale_by_row_count,
            1000,
        )
    assert total.tolist() == (3 * vector).tolist()
    assert scan_results[0].count() < 50


def test_unskewed_words_skip_hot_key_detection_and_use_hash_join(
    spark, hot_keys, capsys
):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 20))
        for start in range(0, 200, 10)
    ]
    model = LanguageModel.fit(
        create_corpus_df(spark, texts), 6, phases=0, common_words=9
    )
    with patch.object(HotKeys, "find", side_effect=AssertionError):
        hash_join_df = model.score(create_corpus_df(spark, texts))
    with patch.object(language_model, "_MOST_HASHED_BYTES", 100):
        oversized_df = model.score(create_corpus_df(spark, texts))
    for scores_df, expect_hash_join in (hash_join_df, True), (oversized_df, False):
        scores_df.explain()
        assert ("ShuffledHashJoin" in capsys.readouterr().out) == expect_hash_join
        actual = [
            (r.n_tokens, r.n_known, model.tokens, r.unigram_score)
            for r in scores_df.collect()
        ]
        assert_same_rows(actual, compute_unigram_scores(texts, texts))


def test_word_skewed_only_across_batches_is_salted(spark, hot_keys, capsys):
    train_texts = ["a a b b hot w1"]
    texts = [f"w{n} a hot" for n in range(40)]
    model = LanguageModel.fit(
        create_corpus_df(spark, train_texts), 6, phases=0, common_words=9
    )
    with patch.object(language_model, "_SCORED_BYTES", 1):
        scores_df = model.score(create_corpus_df(spark, texts))
    scores_df.explain()
    assert SALT in capsys.readouterr().out
    actual = [
        (r.n_tokens, r.n_known, model.tokens, r.unigram_score)
        for r in scores_df.collect()
    ]
    assert_same_rows(actual, compute_unigram_scores(train_texts, texts))
