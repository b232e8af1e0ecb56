"""Find near duplicates by SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``max_bits`` if and only if their Hamming balls of
half that radius share a *variant*. Each fingerprint therefore emits every variant in its ball,
equal variants are grouped, and fingerprints that collide are connected by an edge.

A variant's shuffle key, its *cell*, is the variant XOR-folded into fewer bits. Folding is linear,
so a task can derive from a fingerprint which of its variants fall in a given cell, and one
shuffled row represents all of them: about a hundred rows instead of 2,081 at a distance of 4.
"""

import math
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from feedwell.llm.tasks import (
    Columns,
    annotate,
    join_findings,
    prepare,
    unused_column_name,
)
from feedwell.llm.texts import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_values,
    to_list_array,
    concat_ranges,
    to_utf8_buffer,
)
from feedwell.operators.graph import connected_components
from feedwell.operators.skew import skew_join
from feedwell.session import (
    run_with_row_count,
    run_with_metrics,
    get_shuffle_partitions,
    spill,
)

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Maximum variants per cell. Bits are added to the cell key until no cell can exceed it.
_CELL_VARIANTS = 1 << 21
_CELLS_PER_TASK = 8
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    all_words = to_list_array(words.bounds[[0, -1]], words.values.cast(pa.string()))
    joined, _ = to_utf8_buffer(pc.binary_join(all_words, " "))
    offsets = sizes_to_offsets(words.ends - words.starts + 1)

    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths, words.counts - lengths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(lengths, shingle_counts)] - 1
    hashes = hash_values(
        [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )

    # A histogram of one hash byte gives the set-bit counts for eight bit positions at once.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    majority_bytes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bytes.append(
            np.packbits(
                2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None], axis=1
            )
        )
    return [np.hstack(majority_bytes).view(np.int64).ravel()]


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bitwise majority of each text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time, and
    ties give 0. A short text forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return annotate(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


class HammingBall:
    """All masks that flip up to half of ``max_bits`` bits, indexed by their cell XOR delta."""

    def __init__(self, max_bits: int, cell_bits: int):
        self.max_bits = max_bits
        self.cell_bits = cell_bits
        radius = self.radius(max_bits)
        flips = (bits for n in range(radius + 1) for bits in combinations(range(64), n))
        masks = np.fromiter(
            (sum(1 << bit for bit in bits) for bits in flips), np.uint64
        )
        self._masks = masks[np.argsort(self.fold(masks))]
        self.moves, self._firsts, self._sizes = np.unique(
            self.fold(self._masks), return_index=True, return_counts=True
        )

    @staticmethod
    def radius(max_bits: int) -> int:
        """Return half of ``max_bits``, rounded up."""
        return (max_bits + 1) // 2

    def fold(self, values: np.ndarray) -> np.ndarray:
        """XOR-fold each value into its cell key."""
        slices = (values >> np.uint64(shift) for shift in range(0, 64, self.cell_bits))
        return reduce(operator.xor, slices) & np.uint64((1 << self.cell_bits) - 1)

    def _collisions(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and flip mask of each colliding variant in these cells."""
        delta_indices = np.searchsorted(self.moves, cells ^ self.fold(fingerprints))
        fingerprints = np.repeat(fingerprints, self._sizes[delta_indices])
        masks = self._masks[
            concat_ranges(self._firsts[delta_indices], self._sizes[delta_indices])
        ]
        variants = fingerprints ^ masks
        order = np.argsort(variants)
        duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
        colliding = order[np.union1d(duplicates, duplicates + 1)]
        return fingerprints[colliding], masks[colliding]

    def links(self, rows: pa.Table) -> pa.RecordBatch:
        """Return the near-duplicate edges in ``rows``, which must contain complete cells.

        A fingerprint is paired only with the variant's *hub*: the lowest fingerprint within
        ``max_bits // 2`` flips of it. A pair collides at many variants but is emitted only at the
        one where the hub has flipped the lower half of the differing bits. If a third fingerprint
        is the hub there, it is lower than both and near both, so they are connected through it.
        """
        fingerprints, masks = self._collisions(
            *(c.to_numpy().view(np.uint64) for c in rows.columns)
        )
        order = np.lexsort(
            (
                fingerprints,
                np.bitwise_count(masks) > self.max_bits // 2,
                fingerprints ^ masks,
            )
        )
        fingerprints = fingerprints[order]
        masks = masks[order]
        hubs = np.searchsorted(fingerprints ^ masks, fingerprints ^ masks)

        distances = np.bitwise_count(fingerprints[hubs] ^ fingerprints)
        is_near = (fingerprints[hubs] < fingerprints) & (distances <= self.max_bits)
        is_midpoint = (np.bitwise_count(masks[hubs]) == distances // 2) & (
            masks[hubs] < masks & -masks
        )
        endpoints = (
            fingerprints[hubs][is_near & is_midpoint],
            fingerprints[is_near & is_midpoint],
        )
        return pa.record_batch(
            [endpoint.view(np.int64) for endpoint in endpoints], ["src", "dst"]
        )

    def meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges from batches of ``cell`` and ``fingerprint`` rows sorted by cell."""
        buffered = []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            last_cell_start = int(np.searchsorted(cells, cells[-1]))
            if last_cell_start or (
                buffered and buffered[-1]["cell"][0] != batch["cell"][0]
            ):
                yield self.links(
                    pa.Table.from_batches([*buffered, batch[:last_cell_start]])
                )
                buffered = []
            buffered.append(batch[last_cell_start:])
        if buffered:
            yield self.links(pa.Table.from_batches(buffered))


def _home_cell(cell_bits: int) -> Column:
    slices = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, cell_bits)
    )
    cell_mask = shiftrightunsigned(lit(-1).cast("long"), 64 - cell_bits)
    return reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND(cell_mask)


def _choose_cell_bits(fingerprints_df: DataFrame, count: int, max_bits: int) -> int:
    """Choose a cell key width that keeps every task busy and avoids oversized cells.

    A cell receives at most one ball of variants per fingerprint in the largest cell.
    """
    ball_size = sum(math.comb(64, n) for n in range(HammingBall.radius(max_bits) + 1))
    max_per_cell = max(_CELL_VARIANTS // ball_size, 1)
    min_cells = max(
        2 * count // max_per_cell,
        _CELLS_PER_TASK * get_shuffle_partitions(fingerprints_df.sparkSession),
    )
    for bits in range((min_cells - 1).bit_length(), 64, 3):
        oversized_df = (
            fingerprints_df.groupBy(_home_cell(bits))
            .count()
            .where(col("count") > max_per_cell)
        )
        if count <= max_per_cell or not oversized_df.count():
            return bits
    return 64


def link_fingerprints(
    fingerprints_df: DataFrame, max_bits: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return ``src``/``dst`` edges between distinct, materialized ``fingerprint`` values.

    Each edge is unique and has a Hamming distance of at most ``max_bits``. Any two fingerprints
    that close are connected directly or transitively, so dense groups do not expand to all pairs.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6; larger balls cannot be listed")
    prepare(fingerprints_df.sparkSession)
    ball = HammingBall(
        max_bits, _choose_cell_bits(fingerprints_df, fingerprints_df.count(), max_bits)
    )
    cell_deltas = from_json(lit(str(ball.moves.view(np.int64).tolist())), "array<long>")
    home_cells_df = fingerprints_df.select(
        "fingerprint", _home_cell(ball.cell_bits).alias("home")
    )
    exploded_df = home_cells_df.withColumn("move", explode(cell_deltas)).select(
        col("home").bitwiseXOR(col("move")).alias("cell"), "fingerprint"
    )
    # Rows are small but expensive to process, so fix the partition count to prevent AQE coalescing.
    partitioned_df = exploded_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), "cell"
    )
    return partitioned_df.sortWithinPartitions("cell").mapInArrow(
        ball.meet, "src long, dst long"
    )


def _with_group_min_rank(
    docs: DataFrame, rank: Column, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each document's ``rank``, ``fingerprint`` and its group's minimum rank (``first``)."""
    ranked_df = fingerprint(docs.select(rank.alias("rank"), "text"), shingle_words)
    rows, row_count = run_with_row_count(spill, ranked_df.drop("text"))
    fingerprints_df = spill(
        rows.groupBy("fingerprint").agg(F.min("rank").alias("first"))
    )

    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_bits)
    ).toDF("fingerprint", "group")
    grouped_df = fingerprints_df.join(components_df, "fingerprint", "left")
    grouped_df = spill(grouped_df.withColumn("group", coalesce("group", "fingerprint")))
    min_ranks_df = grouped_df.groupBy("group").agg(F.min("first").alias("first"))
    lookup_df = skew_join(
        grouped_df.drop("first"), min_ranks_df, ["group"], row_count=row_count
    )
    return skew_join(
        rows, lookup_df.drop("group"), ["fingerprint"], row_count=row_count
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the lowest id in the connected component, or null if all its ids are null.
    Texts with no words form one group.
    """
    rows = _with_group_min_rank(docs, col("doc_id"), shingle_words, max_bits)
    return rows.select("rank", "fingerprint", "first").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate each near-duplicate group to exactly one unchanged row, with the lowest id.

    Null ids sort last, and ties are broken by a hash of the whole row.
    """
    row_hash = xxhash64(struct(docs["*"]).cast("string"))
    rank = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", row_hash.alias("content")
    )
    rows = _with_group_min_rank(docs, rank, shingle_words, max_bits)
    rank_counts_df = rows.groupBy(
        "rank", (col("rank") == col("first")).alias("stays")
    ).count()
    duplicates_df, metrics = run_with_metrics(
        spill,
        rank_counts_df.where(~col("stays") | (col("count") > 1)),
        all=F.count("*"),
        repeated=count_if("stays"),
    )

    rank_col = unused_column_name(docs)
    ranked_df = docs.withColumn(rank_col, rank)
    deduped_df = join_findings(
        ranked_df,
        col(rank_col),
        duplicates_df.select("rank"),
        metrics["all"],
        "left_anti",
    )
    if metrics["repeated"]:
        tied_ranks_df = duplicates_df.where("stays").select("rank")
        tied_rows_df = join_findings(
            ranked_df, col(rank_col), tied_ranks_df, metrics["repeated"], "left_semi"
        )
        deduped_df = deduped_df.union(tied_rows_df.dropDuplicates([rank_col]))
    return deduped_df.drop(rank_col)
