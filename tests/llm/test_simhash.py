"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedwell.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    column,
    create_corpus_df,
    lower,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows


def plain_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(values, max_bits: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= max_bits
    }


def generate_fingerprints(max_bits: int, count: int) -> set[int]:
    """Generate fingerprint chains with Hamming distances around ``max_bits``, plus one dense cluster."""
    rng = random.Random(max_bits)
    values = [0, 2**64 - 1]
    while len(values) < count:
        flipped_bits = rng.sample(
            range(64), rng.randint(max(max_bits - 1, 0), max_bits + 1)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return {*values, *(0x0F0F0F0F0F0F ^ rng.getrandbits(9) << 55 for _ in range(count))}


@pytest.mark.parametrize("max_bits", range(7))
def test_meet_in_the_middle_preserves_components_across_batch_boundaries(max_bits):
    values = generate_fingerprints(max_bits, 100 if max_bits < 5 else 10)
    ball = simhash.HammingBall(max_bits, 7)
    fingerprints = np.array(list(values), np.uint64)
    cells = (ball.fold(fingerprints)[:, None] ^ ball.moves).ravel()
    table = pa.table(
        {"cell": cells, "fingerprint": fingerprints.repeat(len(ball.moves))}
    ).sort_by("cell")
    edge_table = pa.Table.from_batches(ball.meet(iter(table.to_batches(37))))
    edges = list(
        zip(*(col.to_numpy().view(np.uint64).tolist() for col in edge_table.columns))
    )
    expected = find_near_pairs(values, max_bits)
    assert len(edges) == len(set(edges)) and set(edges) <= expected
    assert groups(values, edges) == groups(values, expected)


def test_splits_oversized_cells_and_avoids_all_pairs_in_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_CELL_VARIANTS", 5000)
    values = generate_fingerprints(4, 120)
    signed = np.array(list(values), np.uint64).view(np.int64)
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed}))
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    expected = find_near_pairs(values, 4)
    assert groups(values, edges) == groups(values, expected)
    assert len(edges) < len(expected) / 3


def test_groups_match_reference_on_edge_cases(spark, odd_corpus, hot_keys):
    fingerprints = [
        (doc_id, plain_fingerprint(text)) for doc_id, text, _ in EDGE_CASE_DOCS
    ]
    values = {value for _, value in fingerprints}
    components = groups(values, find_near_pairs(values, 4))

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if v in components[value] and n is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, odd_corpus), expected)


def test_drop_near_duplicates_keeps_lowest_id(spark):
    original = prose("original", 3000)
    texts = [
        prose(1),
        *(f"{original} {prose(n, 15)}" for n in range(6)),
        prose(2),
        prose(1),
    ]
    assert len(set(map(plain_fingerprint, texts))) > 4
    assert column(
        simhash.drop_near_duplicates(create_corpus_df(spark, texts)), "doc_id"
    ) == [0, 1, 7]
