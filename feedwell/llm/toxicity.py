"""Score text toxicity using fuzzy lexicon matching and the context of each match."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
)

from feedwell.llm.learning import count_labels, sample_features, sigmoid
from feedwell.llm.lexicon import STEM_WILDCARD, Lexicon
from feedwell.llm.tasks import (
    Columns,
    Piece,
    annotate,
    join_findings,
    scan,
    share,
    unused_column_name,
)
from feedwell.llm.texts import TokenizedTexts, byte_classes, to_utf8_buffer
from feedwell.session import run_with_row_count, spill

CONTEXT_WORDS = 5

# English, French, German and Spanish words that indicate direct address.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself u tu toi vous du dich dir dein deine tú usted eres".split()
)
# Words in the same languages that indicate reported speech or discussion of a word.
_REPORTING_WORDS = frozenset(
    """said says called wrote quoted shouted word words term insult slur
    dit écrit traité mot insulte sagte nannte schrieb wort beleidigung
    dijo llamó escribió palabra insulto""".split()
)
_TYPOGRAPHIC_QUOTES = "[«»“”„‹›]"
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
# Treated as letter substitutes inside a word, and as punctuation at either end.
_OBFUSCATION_CHARS = "!$*@"
_WORD_BYTE_CLASSES = byte_classes(rb"[0-9a-z!$*@\x80-\xFF]")

_LEAST_TOXIC_TEXTS = 3
_LEAST_PRECISION = 0.75
_LONGEST_TERM = 64
_STEM_LENGTHS = range(4, 9)
_LEAST_GAIN_OF_STEM = 2
# Upper bound (loose in practice) on the expected number of false-positive terms.
_EXPECTED_FALSE_TERMS = 8
_COOCCURRENCE_THRESHOLD = 0.95
# Term kinds, in lexicon sort order.
_KNOWN, _WORD, _STEM = range(3)
# Priors for the intercept and the abuse, misspelled abuse and quotation weights.
_PRIOR_WEIGHTS = np.array([-3.0, 7.0, -1.0, 1.0])
_PRIOR_STRENGTH = 0.5
_USAGES_TYPE = "array<struct<spelling: string, term: int, edits: int, abuse: double, quotation: double>>"


class TermUsage(NamedTuple):
    """Abuse and quotation scores for one spelling of a term in one text."""

    spelling: str
    term: int
    edits: int
    abuse: float
    quotation: float


def _normalize_and_tokenize(
    texts: pa.Array,
) -> tuple[pa.Array, TokenizedTexts, pa.Array]:
    """Normalize case and punctuation, and return the texts, tokens and trimmed vocabulary."""
    texts = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(texts, _OTHER_PUNCTUATION)).as_py():
        texts = pc.replace_substring_regex(texts, _TYPOGRAPHIC_QUOTES, '"')
        texts = pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
    tokens = TokenizedTexts.of(texts, _WORD_BYTE_CLASSES)
    return texts, tokens, pc.utf8_trim(tokens.vocabulary, _OBFUSCATION_CHARS)


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct spellings and the indices of each distinct (spelling, text) pair."""
    _, tokens, spellings = _normalize_and_tokenize(texts)
    encoded = spellings.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)[tokens.codes]
    pair_keys = codes * len(texts) + tokens.owners
    return encoded.dictionary, *np.divmod(pc.unique(pair_keys).to_numpy(), len(texts))


def _count_words(pieces: Iterator[Piece]) -> Iterator[Columns]:
    for texts, labels in pieces:
        spellings, codes, text_indices = _distinct_words(texts)
        yield spellings, np.bincount(codes), np.bincount(
            codes, labels.to_numpy()[text_indices]
        )


def _example_word_pairs(pieces: Iterator[Piece]) -> Iterator[Columns]:
    for texts, example_ids in pieces:
        spellings, codes, text_indices = _distinct_words(texts)
        yield example_ids.take(text_indices), spellings.take(codes)


def _term_struct(kind: int, rank: Column) -> Column:
    """Wrap ``word`` in a ``term`` struct that sorts in lexicon order."""
    # Among stems matching the same word forms, prefer the longest to minimize false positives.
    sort_keys = {
        "kind": lit(kind),
        "rank": rank.cast("double"),
        "brevity": -F.length("word"),
    }
    return struct(
        *(value.alias(name) for name, value in sort_keys.items()), "word"
    ).alias("term")


def _select_significant_terms(
    word_counts: DataFrame, toxic_rate: float, kind: int
) -> DataFrame:
    """Select words that predict toxicity with high precision and pass a likelihood-ratio test."""
    word_counts, num_tests = run_with_row_count(
        spill, word_counts.where(col("texts") >= _LEAST_TOXIC_TEXTS)
    )
    observed = (col("texts") - col("toxic"), col("toxic"))
    log_likelihood_ratio = sum(
        coalesce(count * log(count / (col("texts") * rate)), lit(0))
        for count, rate in zip(observed, (1 - toxic_rate, toxic_rate))
    )
    is_precise = col("toxic") >= max(_LEAST_PRECISION, toxic_rate) * col("texts")
    significant = word_counts.where(
        is_precise
        & (log_likelihood_ratio > math.log(max(num_tests, 1) / _EXPECTED_FALSE_TERMS))
    )
    return significant.select(_term_struct(kind, -F.round(log_likelihood_ratio, 6)))


def _aggregate_by_stem(word_counts: DataFrame) -> DataFrame:
    """Aggregate words by prefix, since each inflected form of an insult may be rare.

    Each form counts as one text, so a single frequent word or heavily duplicated text cannot
    make a stem significant.
    """
    length = explode(lit(list(_STEM_LENGTHS))).alias("length")
    forms = word_counts.select("*", length).where(col("length") <= F.length("word"))
    stem = concat(left("word", "length"), lit(STEM_WILDCARD))
    return forms.groupBy(stem.alias("word")).agg(
        F.count("*").alias("texts"), F.sum(col("toxic") / col("texts")).alias("toxic")
    )


def _find_candidate_terms(
    examples: DataFrame, label_counts: np.ndarray, known_terms: Sequence[str]
) -> DataFrame:
    """Return the known terms plus the words and stems significantly associated with toxicity."""
    known = pa.table(
        {
            "word": pa.array(known_terms, pa.string()),
            "place": np.arange(len(known_terms)),
        }
    )
    known = examples.sparkSession.createDataFrame(known).select(
        _term_struct(_KNOWN, col("place"))
    )
    partial_counts = scan(
        examples, _count_words, "word string, texts long, toxic double", "label"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    word_counts = spill(word_counts.where(F.length("word").between(1, _LONGEST_TERM)))
    toxic_rate = float(label_counts[1] / label_counts.sum())
    word_terms = _select_significant_terms(word_counts, toxic_rate, _WORD)
    return known.union(word_terms).union(
        _select_significant_terms(_aggregate_by_stem(word_counts), toxic_rate, _STEM)
    )


def _match_example_terms(
    examples: DataFrame, terms: DataFrame, term_count: int, known_terms: Sequence[str]
) -> DataFrame:
    """Return distinct (``example``, ``term``) pairs, using each word's first matching term."""
    stem_lengths = {
        *_STEM_LENGTHS,
        *(len(term) - 1 for term in known_terms if term.endswith(STEM_WILDCARD)),
    }
    stems = (
        concat(left("word", lit(n)), lit(STEM_WILDCARD)) for n in sorted(stem_lengths)
    )
    words = scan(examples, _example_word_pairs, "example long, word string", "example")
    forms = words.withColumn("form", explode(array("word", *stems)))
    matches = join_findings(
        forms, col("form"), terms.select("term.word", "term"), term_count, "inner"
    )
    first_matches = matches.groupBy("example", "word").agg(F.min("term").alias("term"))
    return first_matches.select("example", "term").distinct()


def _find_cooccurring_terms(
    example_terms: DataFrame, reference_terms: DataFrame, term_stats: DataFrame
) -> DataFrame:
    """Pair each learned ``term`` with every higher-ranked term (``host``) in nearly all its texts."""
    pairs = example_terms.join(
        reference_terms.withColumnRenamed("term", "host"), "example"
    )
    pairs = pairs.where((col("host") < col("term")) & (col("term.kind") != _KNOWN))
    pair_counts = pairs.groupBy("term", "host").count().join(term_stats, "term")
    cooccurring = pair_counts.where(
        col("count") >= _COOCCURRENCE_THRESHOLD * col("texts")
    )
    return spill(cooccurring.select("term", "host"))


def _drop_cooccurring_terms(terms: DataFrame, example_terms: DataFrame) -> DataFrame:
    """Drop learned terms that almost always co-occur with a single retained, higher-ranked term.

    These are spurious: they only look abusive because they appear in a toxic text with many
    near-duplicates.
    """
    is_outranked = col("term") != F.min("term").over(Window.partitionBy("example"))
    by_term = example_terms.withColumn("follows", is_outranked).groupBy("term")
    term_stats = spill(
        by_term.agg(F.count("*").alias("texts"), count_if("follows").alias("follows"))
    )

    # A term that ranks first in enough of its texts is always retained. Checking against these
    # anchors first prunes most spurious terms and avoids a quadratic self-join on long texts.
    anchor_terms = term_stats.where(
        col("follows") < _COOCCURRENCE_THRESHOLD * col("texts")
    )
    spurious_terms = _find_cooccurring_terms(
        example_terms, example_terms.join(anchor_terms, "term", "left_semi"), term_stats
    )
    terms = terms.join(spurious_terms, "term", "left_anti")
    remaining = example_terms.join(anchor_terms, "term", "left_anti").join(
        spurious_terms, "term", "left_anti"
    )

    pairs = _find_cooccurring_terms(remaining, remaining, term_stats)
    while not pairs.isEmpty():
        # A ``host`` that never appears as a ``term`` is retained, so its paired terms are dropped.
        # A dropped term can no longer eliminate others.
        unresolved = pairs.select(col("term").alias("host"))
        spurious_terms = (
            pairs.join(unresolved, "host", "left_anti").select("term").distinct()
        )
        terms = spill(terms.join(spurious_terms, "term", "left_anti"))
        pairs = pairs.join(spurious_terms, "term", "left_anti")
        pairs = spill(pairs.join(spurious_terms.toDF("host"), "host", "left_anti"))
    return terms


def _drop_redundant_stems(terms: DataFrame, example_terms: DataFrame) -> DataFrame:
    """Drop learned stems that match too few examples beyond those covered by other term kinds."""
    example_terms = example_terms.join(terms, "term", "left_semi")
    is_stem = col("term.kind") == _STEM
    stem_only_matches = example_terms.where(is_stem).join(
        example_terms.where(~is_stem), "example", "left_anti"
    )
    stems = (
        stem_only_matches.groupBy("term")
        .count()
        .where(col("count") >= _LEAST_GAIN_OF_STEM)
    )
    return terms.where(~is_stem).union(stems.select("term"))


def _learn_terms(
    examples: DataFrame, label_counts: np.ndarray, known_terms: list[str]
) -> list[str]:
    """Return the known terms followed by the abusive words and stems learned from the examples."""
    if not label_counts.all():
        return known_terms
    terms, term_count = run_with_row_count(
        spill, _find_candidate_terms(examples, label_counts, known_terms)
    )
    example_terms = spill(
        _match_example_terms(
            examples.where("label = 1"), terms, term_count, known_terms
        )
    )
    terms = _drop_redundant_stems(
        _drop_cooccurring_terms(terms, example_terms), example_terms
    )
    return terms.orderBy("term").select("term.word").toArrow()["word"].to_pylist()


def _cue_proximity(
    is_cue: np.ndarray, tokens: TokenizedTexts, positions: np.ndarray
) -> np.ndarray:
    """Score each position by its nearest cue: 1 if adjacent, down to 0 if none is in the window."""
    offsets = np.r_[-CONTEXT_WORDS:0, 1 : CONTEXT_WORDS + 1]
    neighbors = positions[:, None] + offsets
    text_indices = tokens.owners[positions, None]
    in_bounds = (tokens.bounds[text_indices] <= neighbors) & (
        neighbors < tokens.bounds[text_indices + 1]
    )
    cue_mask = in_bounds & is_cue[tokens.codes[np.where(in_bounds, neighbors, 0)]]
    return (cue_mask * (1 - (abs(offsets) - 1) / (2 * CONTEXT_WORDS))).max(axis=1)


def _is_quoted(
    texts: pa.Array, tokens: TokenizedTexts, positions: np.ndarray
) -> np.ndarray:
    """Return whether each token at ``positions`` is enclosed in double quotes on its line."""
    data, offsets = to_utf8_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    token_starts = tokens.starts[positions]
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    line_bounds = np.union1d(np.flatnonzero(byte_values == ord("\n")), offsets)
    lines = np.searchsorted(line_bounds, token_starts, "right")
    start_idx, token_idx, end_idx = np.searchsorted(
        quote_offsets, [line_bounds[lines - 1], token_starts, line_bounds[lines]]
    )
    return ((token_idx - start_idx) % 2 == 1) & (end_idx > token_idx)


def find_term_usages(texts: pa.Array, lexicon: Lexicon) -> list[list[TermUsage]]:
    """Find and score the usages of lexicon terms in each text.

    A match gets a quotation score for being inside quotation marks or near a reporting word. The
    remainder is its abuse score, weighted up to double when a second-person word is nearby.
    """
    texts, tokens, spellings = _normalize_and_tokenize(texts)
    vocabulary = spellings.to_numpy(zero_copy_only=False)
    matches = list(map(lexicon.nearest, vocabulary))
    positions = np.flatnonzero(np.fromiter(map(bool, matches), bool)[tokens.codes])

    second_person_score, reporting_score = (
        _cue_proximity(
            np.asarray(pc.is_in(spellings, pa.array(cues))), tokens, positions
        )
        for cues in (_SECOND_PERSON_WORDS, _REPORTING_WORDS)
    )
    quotation = np.maximum(
        _is_quoted(texts, tokens, positions),
        reporting_score * (1 - second_person_score),
    )
    scores = np.stack([(1 - quotation) * (1 + second_person_score), quotation], axis=1)
    score_totals = defaultdict(float)
    for key, score in zip(
        zip(tokens.owners[positions], vocabulary[tokens.codes[positions]]), scores
    ):
        score_totals[key] += score
    usages = [[] for _ in range(len(texts))]
    for (text_idx, spelling), score in score_totals.items():
        edits, term = lexicon.nearest(spelling)
        usages[text_idx].append(TermUsage(spelling, term, edits, *score.tolist()))
    return usages


def _build_shard_matcher(
    df: DataFrame, shard: Sequence[str]
) -> Callable[[pa.Array], Columns]:
    """Return a function that tasks call to find usages of one shard's terms."""
    lexicon = share(df, Lexicon(shard))
    return lambda texts: [find_term_usages(texts, lexicon.value)]


def _parse_usages(texts: pa.Array | pa.ChunkedArray) -> list[list[TermUsage]]:
    return [
        [TermUsage(**usage) for usage in usages or ()] for usages in texts.to_pylist()
    ]


def _merge_shard_usages(*shards: Iterable[TermUsage]) -> list[TermUsage]:
    """Merge one text's usages across shards, keeping the lowest edit distance per spelling."""
    best_by_spelling: dict[str, TermUsage] = {}
    for usage in chain(*shards):
        if usage.edits < best_by_spelling.setdefault(usage.spelling, usage).edits:
            best_by_spelling[usage.spelling] = usage
    return list(best_by_spelling.values())


def _with_term_usages(
    docs: DataFrame, shards: Iterable[Sequence[str]], output_col: str
) -> DataFrame:
    """Add a column of term usages, with one pass per shard so a task loads only one shard."""
    digest = sha2(col("text").cast("string"), 256)

    def find_shard_usages(shard: Sequence[str]) -> DataFrame:
        matches = annotate(
            docs.select("text"),
            _build_shard_matcher(docs, shard),
            f"uses {_USAGES_TYPE}",
        )
        matches = matches.where(size("uses") > 0).select(digest.alias("digest"), "uses")
        return spill(matches.select("digest", explode("uses").alias("use")).distinct())

    usages = reduce(DataFrame.union, map(find_shard_usages, shards))
    by_text = usages.groupBy("digest").agg(
        sort_array(collect_list("use")).alias(output_col)
    )
    return join_findings(
        docs, digest, spill(by_text), usages.count() * len(TermUsage._fields), "left"
    )


def _build_features(uses: Sequence[TermUsage]) -> list[float]:
    exact = sum(usage.abuse for usage in uses if not usage.edits)
    # Cap each fuzzy match: a repeated unusual spelling is weak evidence, as it may be a name.
    misspelled = sum(min(usage.abuse, 2) for usage in uses if usage.edits)
    abuse = math.log1p(exact + misspelled)
    quotation = sum(usage.quotation for usage in uses)
    return [1, abuse, abuse - math.log1p(exact), math.log1p(quotation)]


def _find_benign_spellings_and_features(
    texts: Sequence[Sequence[TermUsage]], labels: np.ndarray
) -> tuple[frozenset[str], np.ndarray]:
    """Return benign spellings (fuzzy matches in non-toxic texts) and features that exclude them.

    The exclusion is leave-one-out: if an example could mark its own spellings as benign, label
    leakage would hide the false positives from fuzzy matching.
    """
    benign_by_text = [
        {
            usage.spelling
            for usage in usages
            if not label and usage.edits and usage.abuse > usage.quotation
        }
        for usages, label in zip(texts, labels)
    ]
    benign_counts = Counter(
        spelling for spellings in benign_by_text for spelling in spellings
    )
    features = [
        _build_features(
            [
                usage
                for usage in usages
                if benign_counts[usage.spelling] <= (usage.spelling in spellings)
            ]
        )
        for usages, spellings in zip(texts, benign_by_text)
    ]
    return frozenset(benign_counts), np.reshape(features, (-1, len(_PRIOR_WEIGHTS)))


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized toward the prior."""
    weights = _PRIOR_WEIGHTS.copy()
    for _ in range(50):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (scores - labels))
        hessian = features.T * (sample_weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(weights)),
            gradient + _PRIOR_STRENGTH * (weights - _PRIOR_WEIGHTS),
        )
        weights -= step / max(np.linalg.norm(step), 1)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a lexicon, an allowlist of benign spellings and feature weights.

    Terms that exceed the per-task shard size are stored in ``further_shards``.
    """

    lexicon: Lexicon
    harmless: frozenset[str]
    weights: np.ndarray
    further_shards: Sequence[Sequence[str]] = ()

    @property
    def terms(self) -> list[str]:
        """The words and stems of all shards."""
        return list(chain(self.lexicon.terms, *self.further_shards))

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        known_terms: Iterable[str] = (),
        shard_terms: int = 2000,
        max_examples: int = 40_000,
    ) -> ToxicityModel:
        """Fit on ``text`` and a ``label`` of 0 or 1, ignoring unlabeled rows.

        Examples are deduplicated. Words and stems are selected using counts over all examples and
        appended to ``known_terms``, where a stem is written as ``nitwit*``. Each shard of
        ``shard_terms`` terms requires one pass over the texts. The weights and benign spellings are
        learned from a sample of at most ``max_examples``; sampling does not affect the lexicon.
        Unless both classes are present, the lexicon contains only the known terms.
        """
        examples = examples.select("text", col("label").cast("int")).where(
            "label in (0, 1)"
        )
        examples = examples.withColumn("text", col("text").cast("string")).distinct()
        examples = spill(examples.withColumn("example", monotonically_increasing_id()))
        label_counts = count_labels(examples)
        normalized_terms = list(
            dict.fromkeys(term.lower() for term in known_terms if term)
        )
        shards = list(
            batched(_learn_terms(examples, label_counts, normalized_terms), shard_terms)
        ) or [()]

        usages_by_text = None
        for shard in shards:
            matcher = _build_shard_matcher(examples, shard)
            sample = sample_features(
                examples, label_counts, max_examples, matcher, f"uses {_USAGES_TYPE}"
            )
            shard_usages = _parse_usages(sample["uses"])
            usages_by_text = (
                list(map(_merge_shard_usages, usages_by_text, shard_usages))
                if usages_by_text
                else shard_usages
            )
        labels = sample["label"].to_numpy()
        benign_spellings, features = _find_benign_spellings_and_features(
            usages_by_text, labels
        )
        weights = _fit_weights(features, labels, sample["weight"].to_numpy())
        return cls(Lexicon(shards[0]), benign_spellings, weights, shards[1:])

    def _judge(self, texts: pa.Array, *extra_usages: pa.Array) -> Columns:
        usages_by_text = map(
            _merge_shard_usages,
            find_term_usages(texts, self.lexicon),
            *map(_parse_usages, extra_usages),
        )
        usages_by_text = [
            [usage for usage in usages if usage.spelling not in self.harmless]
            for usages in usages_by_text
        ]
        scores = sigmoid(
            np.array(list(map(_build_features, usages_by_text))) @ self.weights
        )
        return scores, [
            sorted(usage.spelling for usage in usages) for usages in usages_by_text
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``terms`` (matches as spelled in the text).

        Texts with no matches, including null and empty ones, all get the same low score.
        """
        model = share(docs, replace(self, further_shards=()))
        temp_cols = [unused_column_name(docs)] if self.further_shards else []
        if temp_cols:
            docs = _with_term_usages(docs, self.further_shards, *temp_cols)
        schema = "score double, terms array<string>"
        scored = annotate(
            docs, lambda *arrays: model.value._judge(*arrays), schema, *temp_cols
        )
        return scored.drop(*temp_cols)
