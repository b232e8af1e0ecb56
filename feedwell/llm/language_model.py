"""Train a recurrent language model on a corpus and score each text by its log probability.

Word counts are computed in Spark and stay in a DataFrame because the vocabulary is unbounded. The
network models the most frequent words plus one out-of-vocabulary (OOV) token, whose probability is
split among the remaining words by count. Training is data-parallel: each task trains on its own
partition, then the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from feedwell.llm.gru import EOS_TOKEN_ID, GRUNetwork
from feedwell.llm.learning import Adam
from feedwell.llm.tasks import (
    Columns,
    Piece,
    annotate,
    scan,
    share,
    sum_over_partitions,
)
from feedwell.llm.texts import sizes_to_offsets, to_list_array
from feedwell.operators.skew import get_hot_key_threshold, skew_join
from feedwell.session import run_with_metrics, get_shuffle_partitions, spill

_RARE, _FIRST_WORD = 1, 2
_MAX_COMMON_WORD_LENGTH = 64
# The network processes all texts in a batch together, so larger batches need fewer steps overall.
_BATCH_BYTES = 1 << 23
# Score batches without splitting: a small remainder still needs one step per word of a long text.
_SCORED_BYTES = 12 << 20
_COUNTED_BYTES = 64 << 20
# Size of a join hash table entry excluding the word itself, and the maximum size of one table.
_ENTRY_BYTES, _MOST_HASHED_BYTES = 96, 64 << 20


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count of each text."""
    # Cast last, because Arrow corrupts a slice that is cast and then lowercased.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.large_string())
    # Replace empty texts with null, or each would be split into one empty word.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.values, np.diff(words.offsets.to_numpy()).astype(np.int64)


def _count_words(pieces: Iterator[Piece]) -> Iterator[Columns]:
    """Pre-aggregate word counts across batches so that they can be shuffled directly."""
    buffer, buffered_bytes = [], 0
    for (texts,) in pieces:
        buffer.append(_tokenize(texts)[0])
        if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= _COUNTED_BYTES:
            yield pa.chunked_array(buffer).value_counts().flatten()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.chunked_array(buffer).value_counts().flatten()


def _collect_top_counts(counts: DataFrame, most: int) -> pa.Table:
    """Collect the most frequent words from a large table of counts.

    Filter by a histogram-based cutoff first, or every partition would send ``most`` rows.
    """
    bucket = floor(16 * log2("count"))
    min_bucket = 0
    total_rows = 0
    for min_bucket, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + bucket_size) >= most:
            break
    return (
        counts.where(bucket >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(most)
        .toArrow()
    )


@dataclass(frozen=True)
class CommonWords:
    """Words broadcast to tasks, by descending count. The network models the first ``modelled``."""

    words: pa.Array
    counts: np.ndarray
    modelled: int

    def read(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, word counts per text, frequency ranks and token IDs.

        Each text's IDs end with ``EOS_TOKEN_ID``. Uncommon words get the rank ``len(self.words)``.
        """
        words, lengths = _tokenize(texts)
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        ids = np.full(len(self.words) + 1, _RARE, np.int32)
        ids[: self.modelled] = np.arange(self.modelled) + _FIRST_WORD
        return (
            words,
            lengths,
            ranks,
            np.insert(ids.take(ranks), sizes_to_offsets(lengths)[1:], EOS_TOKEN_ID),
        )

    def ids(self, texts: pa.Array) -> np.ndarray:
        """Return only the token IDs, limiting the lookup to the network's smaller vocabulary."""
        vocab = slice(self.modelled)
        return CommonWords(self.words[vocab], self.counts[vocab], self.modelled).read(
            texts
        )[-1]


def _train_and_average(
    network: GRUNetwork, docs: DataFrame, common_bc: Broadcast[CommonWords], rate: float
) -> GRUNetwork:
    """Train a copy of the network per partition and average the copies, weighted by token count."""

    def train_partition(pieces: Iterator[Piece]) -> np.ndarray:
        local_network = network.from_vector(network.as_vector())
        token_count = 0
        optimiser = Adam(local_network.weights)
        for (texts,) in pieces:
            token_ids = common_bc.value.ids(texts)
            local_network.learn(token_ids, optimiser, rate)
            token_count += len(token_ids)
        return token_count * np.append(local_network.as_vector(), 1)

    sums = sum_over_partitions(
        docs, train_partition, len(network.as_vector()) + 1, piece_bytes=_BATCH_BYTES
    )
    return network.from_vector(sums[:-1] / sums[-1]) if sums[-1] else network


def _score_texts(texts: pa.Array, network: GRUNetwork, common: CommonWords) -> Columns:
    words, lengths, ranks, token_ids = common.read(texts)
    log_counts = np.log10(np.append(common.counts, 0) + 1).take(ranks)
    is_oov = ranks >= common.modelled
    is_uncommon = ranks == len(common.words)
    offsets = sizes_to_offsets(lengths)
    has_words = lengths > 0

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(texts))
        sums[has_words] = np.add.reduceat(values, offsets[:-1][has_words], dtype=float)
        return sums

    positions = np.flatnonzero(is_uncommon)
    uncommon = words.take(positions).dictionary_encode()
    dict_size = max(len(uncommon.dictionary), 1)
    n_uncommon = np.diff(np.searchsorted(positions, offsets))
    pair_keys = (
        np.repeat(dict_size * np.arange(len(texts)), n_uncommon)
        + uncommon.indices.to_numpy()
    )
    pair_keys, pair_counts = np.unique(pair_keys, return_counts=True)
    text_indices, codes = np.divmod(pair_keys, dict_size)
    entries = pa.StructArray.from_arrays(
        [uncommon.dictionary.take(codes), pair_counts], ["word", "uses"]
    )
    max_doc_freq_code = np.bincount(codes, minlength=1).argmax()
    network_log_probs = network.log_likelihoods(token_ids, lengths + 1) / math.log(10)
    return (
        lengths + 1,
        lengths - n_uncommon,
        sum_per_text(log_counts),
        sum_per_text(is_oov),
        network_log_probs + sum_per_text(log_counts * is_oov),
        to_list_array(
            np.searchsorted(pair_keys, dict_size * np.arange(len(texts) + 1)), entries
        ),
        np.bincount(text_indices[codes == max_doc_freq_code], minlength=len(texts)) > 0,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A GRU network and the token counts of its training corpus.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended.
    ``counts`` has one row per word, with the columns ``word`` and ``count``.
    """

    network: GRUNetwork
    common: CommonWords
    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    word_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: int = 4096,
        hidden: int = 16,
        phases: int = 4,
        learning_rate: float = 0.02,
        common_words: int = 1 << 17,
        seed: int = 0,
    ) -> LanguageModel:
        """Count all words and train for one epoch. An empty corpus leaves the network untrained.

        Texts are split by hash into ``phases``, each with twice the data and half the learning
        rate of the previous one. Weights are averaged across tasks after each phase, so they
        depend on partitioning; the counts do not. ``common_words`` limits how many word counts
        are broadcast. It affects only performance, as long as it covers ``vocabulary``.
        """
        docs = docs.select("doc_id", "text")
        partial_counts = scan(
            docs, _count_words, "word string, uses long", piece_bytes=_BATCH_BYTES
        )
        counts, metrics = run_with_metrics(
            spill,
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("uses").alias("count")),
            words=coalesce(F.sum("count"), lit(0)),
            distinct=count("*"),
            word_bytes=coalesce(F.sum(octet_length("word")), lit(0)),
        )
        n_texts = docs.count()

        # Words seen only once stay OOV, so the network learns how often unseen words occur.
        candidates = counts.where(
            f"count > 1 AND octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}"
        )
        top_counts = _collect_top_counts(candidates, common_words)
        n_modelled = min(len(top_counts), vocabulary - _FIRST_WORD)
        words = top_counts["word"].combine_chunks().cast(pa.large_string())
        common = CommonWords(words, top_counts["count"].to_numpy(), n_modelled)

        vocab_counts = common.counts[:n_modelled]
        token_counts = np.array(
            [n_texts, metrics["words"] - vocab_counts.sum(), *vocab_counts]
        )
        network = GRUNetwork.unigram(token_counts + 1, hidden, seed)
        common_bc = share(docs, common)
        hash_bucket = pmod(xxhash64("doc_id", "text"), lit(2**phases - 1)) + 1
        for phase in range(phases):
            phase_docs = docs.where(shiftright(hash_bucket, phase) == 1)
            network = _train_and_average(
                network, phase_docs, common_bc, learning_rate / 2**phase
            )
        n_tokens = metrics["words"] + n_texts
        n_distinct = metrics["distinct"] + bool(n_texts)
        return cls(
            network,
            common,
            counts,
            n_texts,
            n_tokens,
            n_distinct,
            metrics["word_bytes"],
        )

    def _with_counts(
        self, words: DataFrame, row_count: int, max_rows_per_word: int
    ) -> DataFrame:
        """Inner join ``words`` to the training counts on ``word``, adding ``count``.

        Use a shuffle hash join to avoid sorting when each partition's counts fit in memory. Skip
        hot key detection when the upper bound ``max_rows_per_word`` rules out skew.
        """
        spark, counts = words.sparkSession, self.counts
        n_partitions = get_shuffle_partitions(spark)
        if (
            2 * self.word_bytes + _ENTRY_BYTES * self.distinct_tokens
            <= n_partitions * _MOST_HASHED_BYTES
        ):
            counts = counts.hint("shuffle_hash")
        if max_rows_per_word <= max(
            row_count / n_partitions, get_hot_key_threshold(spark)
        ):
            return words.join(counts, "word")
        return skew_join(words, counts, ["word"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return only ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

        ``score`` is the model's log10 probability of each text, and ``unigram_score`` is a unigram
        baseline with add-one smoothing. Both treat all unseen words as one word with count 0.
        ``n_known`` counts the tokens seen in training. A null text is scored as just the EOS token.
        """
        model_bc = share(docs, (self.network, self.common))
        partial_scores = annotate(
            docs.select("doc_id", "text"),
            lambda texts: _score_texts(texts, *model_bc.value),
            "n_tokens long, n_common long, common_logs double, n_rare double, modelled double,"
            " uncommon array<struct<word: string, uses: long>>, has_widest boolean",
            piece_bytes=_SCORED_BYTES,
        )
        # Row IDs are only read after materialisation, so task retries cannot change them.
        with_row_ids = partial_scores.drop("text").withColumn(
            "row", monotonically_increasing_id()
        )
        # An uncommon word's document frequency is bounded by the sum of the per-batch maximums.
        partial_scores, metrics = run_with_metrics(
            spill,
            with_row_ids,
            uncommon=F.sum(size("uncommon")),
            widest=count_if("has_widest"),
        )

        uncommon = partial_scores.select("row", inline("uncommon"))
        seen_words = self._with_counts(
            uncommon, metrics["uncommon"] or 0, metrics["widest"]
        )
        seen_totals = seen_words.groupBy("row").agg(
            F.sum("uses").alias("n_seen"),
            F.sum(col("uses") * log10(col("count") + 1)).alias("seen_logs"),
        )
        joined = partial_scores.drop("uncommon").join(seen_totals, "row", "left")
        joined = joined.fillna(0, ["n_seen", "seen_logs"])

        total_mass = self.tokens + self.distinct_tokens + 1
        modelled_mass = int((self.common.counts[: self.common.modelled] + 1).sum())
        oov_mass = total_mass - modelled_mass - self.texts - bool(self.texts)
        log_count_sum = (
            col("common_logs") + col("seen_logs") + math.log10(self.texts + 1)
        )
        oov_adjustment = col("seen_logs") - col("n_rare") * math.log10(oov_mass)
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_common") + col("n_seen") + min(self.texts, 1)).alias("n_known"),
            (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias(
                "unigram_score"
            ),
            (col("modelled") + oov_adjustment).alias("score"),
        )
