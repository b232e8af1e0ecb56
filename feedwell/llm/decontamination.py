"""Detect benchmark contamination with a prefix-filtered set join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of shingles, ordered by document frequency. A document
that contains the window contains all of them, so the prefix filter needs only the rarest one.
That shingle is the join key; length and position filters then prune most candidates, and the
rest are verified word by word.

Neither side has to fit in memory. Documents are pre-filtered by a ``BloomFilter`` before shuffling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from feedwell.llm.sieve import BloomFilter
from feedwell.llm.tasks import (
    Columns,
    Piece,
    annotate,
    join_findings,
    document_key,
    scan,
    share,
)
from feedwell.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    slice_by_size,
    concat_ranges,
)
from feedwell.operators.skew import lookup_join
from feedwell.session import run_with_row_count, run_with_metrics, spill

WINDOW_WORDS = 10

_SHINGLE_WORDS = 3
_WORDS_PER_BATCH = 1 << 19


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    selected_words = words.values.take(concat_ranges(starts, lengths)).cast(pa.string())
    return pc.binary_join(to_list_array(sizes_to_offsets(lengths), selected_words), " ")


def _generate_item_windows(
    batches: Iterator[Piece], window_words: int
) -> Iterator[Columns]:
    for texts, item_ids in batches:
        words = _tokenize(texts)
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            starts = words.run_starts(length)
            starts = starts[lengths[words.owners[starts]] == length]
            shingle_size = min(length, _SHINGLE_WORDS)
            shingle_starts, hashes = words.ngrams(shingle_size)
            shingle_counts = np.full(len(starts), length - shingle_size + 1)
            shingles = hashes[
                concat_ranges(np.searchsorted(shingle_starts, starts), shingle_counts)
            ]
            yield (
                item_ids.take(words.owners[starts]),
                _join_word_ranges(words, starts, np.full(len(starts), length)),
                np.full(len(starts), length),
                to_list_array(
                    sizes_to_offsets(shingle_counts), shingles.view(np.int64)
                ),
            )


def _summarize_shingles(
    texts: pa.Array, bloom_filter: BloomFilter, sizes: Sequence[int]
) -> Columns:
    """Return each text's word count and its distinct shingles that pass the Bloom filter."""
    words = _tokenize(texts)
    shingles_by_doc = [set() for _ in range(len(texts))]
    for size in sizes:
        starts, hashes = words.ngrams(size)
        hits = bloom_filter.passing(hashes)
        doc_indices, shingles = words.owners[starts[hits]], hashes[hits].view(np.int64)
        for doc_index, shingle in zip(doc_indices.tolist(), shingles.tolist()):
            shingles_by_doc[doc_index].add(shingle)
    return words.counts, [sorted(shingles) for shingles in shingles_by_doc]


def _generate_probes(
    batches: Iterator[Piece],
    bloom_filter: BloomFilter,
    sizes: Sequence[int],
    window_words: int,
) -> Iterator[Columns]:
    """Yield shingle occurrences that pass the Bloom filter, with context to verify a window."""
    for texts, keys in batches:
        words = _tokenize(texts)
        for size in sizes:
            shingle_starts, hashes = words.ngrams(size)
            hits = bloom_filter.passing(hashes)
            context_words = window_words - size if size == _SHINGLE_WORDS else 0
            for chunk in slice_by_size(
                np.full(len(hits), size + 2 * context_words), _WORDS_PER_BATCH
            ):
                positions = shingle_starts[hits[chunk]]
                doc_indices = words.owners[positions]
                starts = np.maximum(
                    positions - context_words, words.bounds[doc_indices]
                )
                ends = np.minimum(
                    positions + size + context_words, words.bounds[doc_indices + 1]
                )
                yield (
                    keys.take(doc_indices),
                    words.counts[doc_indices],
                    hashes[hits[chunk]].view(np.int64),
                    positions - words.bounds[doc_indices],
                    positions - starts,
                    _join_word_ranges(words, starts, ends - starts),
                )


def _select_rarest_shingles(
    shingles: DataFrame, shingle_count: int, doc_summaries: DataFrame
) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``, if any document contains it."""
    doc_freqs = (
        doc_summaries.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    doc_freqs, doc_freq_count = run_with_row_count(spill, doc_freqs)
    joined = lookup_join(
        shingles, doc_freqs, doc_freq_count, ["shingle"], "left", shingle_count
    )
    sort_key = struct(coalesce("count", lit(0)).alias("holders"), "shingle", "offset")
    rarest = joined.groupBy("window", "length").agg(F.min(sort_key).alias("rarest"))
    return rarest.where("rarest.holders > 0").select(
        "window", "length", "rarest.shingle", "rarest.offset"
    )


@dataclass(frozen=True)
class _ContaminationMatches:
    """Per-document summaries, window occurrences, and the window-to-item mapping."""

    census: DataFrame
    occurrences: DataFrame
    owners: DataFrame
    owner_weight: int

    def per_item(self) -> DataFrame:
        """Join occurrences to all items with that window. Templated items share many windows."""
        return lookup_join(self.occurrences, self.owners, self.owner_weight, ["window"])


def _find_window_matches(
    docs: DataFrame, items: DataFrame, window_words: int
) -> _ContaminationMatches:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    id_type = items.select("item_id").dtypes[0][1]
    windows = scan(
        items,
        lambda batches: _generate_item_windows(batches, window_words),
        f"item_id {id_type}, window string, length int, shingles array<long>",
        "item_id",
    )
    windows, metrics = run_with_metrics(
        spill,
        windows.distinct(),
        shingles=coalesce(F.sum(F.size("shingles")), lit(0)),
        # Count a window of very long words as several rows when estimating broadcast size.
        weight=coalesce(F.sum(ceil(octet_length("window") / 256)), lit(0)),
    )
    lengths = windows.select("length").distinct().collect()
    shingle_sizes = sorted({min(length, _SHINGLE_WORDS) for (length,) in lengths})
    exploded_shingles = posexplode("shingles").alias("offset", "shingle")
    shingles = windows.select("window", "length", exploded_shingles)

    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    shingle_filter = share(
        docs, BloomFilter.of(shingles.select("shingle"), metrics["shingles"])
    )
    doc_summaries = annotate(
        keyed_docs,
        lambda texts: _summarize_shingles(texts, shingle_filter.value, shingle_sizes),
        "n_words long, shingles array<long>",
    )
    doc_summaries = spill(doc_summaries.drop("text"))

    prefixes, prefix_count = run_with_row_count(
        spill, _select_rarest_shingles(shingles, metrics["shingles"], doc_summaries)
    )
    prefix_filter = share(
        docs, BloomFilter.of(prefixes.select("shingle"), prefix_count)
    )
    probes = scan(
        keyed_docs,
        lambda batches: _generate_probes(
            batches, prefix_filter.value, shingle_sizes, window_words
        ),
        "key string, n_words long, shingle long, position long, lead int, context string",
        "key",
    )
    candidates = lookup_join(spill(probes), prefixes, metrics["weight"], ["shingle"])

    start = col("position") - col("offset")
    long_enough = col("n_words") >= col("length")
    in_bounds = start.between(0, col("n_words") - col("length"))
    aligned = F.slice(
        split("context", " "), col("lead") - col("offset") + 1, col("length")
    )
    is_match = when(long_enough & in_bounds, array_join(aligned, " ") == col("window"))
    occurrences = candidates.where(is_match).select(
        "key", "window", start.alias("start"), (start + col("length")).alias("end")
    )
    return _ContaminationMatches(
        doc_summaries,
        occurrences,
        windows.select("window", "item_id"),
        metrics["weight"],
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return only ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each row.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter; an item without words has no windows. ``spans`` are the merged,
    end-exclusive word ranges covered by matching windows, and ``n_hit`` is their total length.
    ``item_ids`` is sorted and deduplicated; items with a null id still match but are not listed.
    """
    matches = _find_window_matches(docs, items, window_words)
    intervals = (
        matches.per_item()
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
    )
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = intervals.withColumn("gap", col("start") > prev_max_end).withColumn(
        "span", count_if("gap").over(window_spec)
    )
    distinct_ids = array_distinct(flatten(collect_set("item_ids")))
    item_ids = sort_array(distinct_ids).alias("item_ids")
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), item_ids
    )
    contamination = spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        item_ids,
    )
    return matches.census.join(contamination, "key", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    occurrences = _find_window_matches(docs, items, window_words).occurrences
    contaminated_keys, key_count = run_with_row_count(
        spill, occurrences.select("key").distinct()
    )
    return join_findings(
        docs, document_key(), contaminated_keys, key_count, "left_anti"
    )
