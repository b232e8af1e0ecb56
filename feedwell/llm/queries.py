"""Queries that run each corpus operator on a corpus folder and summarize the result per document.

Texts, spans and ids are reduced to counts and SHA-256 digests, which makes two runs easy to
compare. Models exclude one fold, flagged ``held_out``, from training for use in evaluation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    format_string,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from feedwell.llm import bpe, decontamination, pii, secret_scan, simhash
from feedwell.llm.corpus import CorpusFolder, in_fold, load_default_vocabulary
from feedwell.llm.language_id import LanguageIdentifier
from feedwell.llm.language_model import LanguageModel
from feedwell.llm.quality_classifier import QualityClassifier
from feedwell.llm.quality_rules import QualityRules
from feedwell.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def _span_summary(
    kinds: Sequence[str],
    is_direct_match: Callable[[Column], Column],
    sort_keys: Sequence[str],
) -> list[Column]:
    """Summarize ``spans``: per-kind counts and a digest of direct matches, plus the full list."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            sort_cols = {
                "kind": array_position(lit(list(kinds)), span.kind),
                "start": span.start,
            }
            formatted = format_string(
                "%s:%d:%d", span.kind, span.start, span.end
            ).alias("shown")
            return struct(*(sort_cols[key] for key in sort_keys), span.end, formatted)

        return array_join(
            array_sort(transform(spans, to_sortable_struct))["shown"], ","
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(direct_spans, lambda span: span.kind == kind)).cast("long")

    direct_spans = F.filter("spans", is_direct_match)
    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(direct_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def _verdicts(scored_df: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate component."""
    groups_df = simhash.group_near_duplicates(CorpusFolder(spark, data_dir).documents())
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labelled documents."""
    corpus = CorpusFolder(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(corpus.examples("toxic", ~held_out))
    return _verdicts(model.score(corpus.documents()), held_out, TOXICITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, and whether each document passes and resembles the good examples."""
    corpus = CorpusFolder(spark, data_dir)
    docs = corpus.documents().select("doc_id", "text")
    result_df = QualityRules.fit(
        corpus.examples("quality", col("quality") == 1), docs
    ).apply(docs)
    return result_df.select(*result_df.drop("text", "log_ratio").columns, "log_ratio")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII spans (email, IP, card, phone), including inferred ones."""
    spans_df = pii.find_personal_data(CorpusFolder(spark, data_dir).documents())
    summary_cols = _span_summary(
        pii.KINDS, lambda span: ~span.inferred, ["kind", "start"]
    )
    return spans_df.select("doc_id", *summary_cols)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    corpus = CorpusFolder(spark, data_dir)
    sorted_item_ids = array_sort(col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(
        corpus.documents(), corpus.benchmark()
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too low to trust."""
    docs = CorpusFolder(spark, data_dir).documents()
    held_out = in_fold(2, 4)
    predictions_df = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's credential spans, both plain-text and encoded."""
    spans_df = secret_scan.find_secrets(CorpusFolder(spark, data_dir).documents())
    summary_cols = _span_summary(
        secret_scan.KINDS, lambda s: size(s.layers) == 0, ["start", "kind"]
    )
    return spans_df.select("doc_id", *summary_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a neural network trained on the labelled documents."""
    corpus = CorpusFolder(spark, data_dir)
    held_out = in_fold(2, 4)
    model = QualityClassifier.fit(corpus.examples("quality", ~held_out))
    return _verdicts(model.score(corpus.documents()), held_out, QUALITY_THRESHOLD)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = CorpusFolder(spark, data_dir).documents()
    return bpe.encode(
        docs, load_default_vocabulary(), packed=True, read_back=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a unigram baseline."""
    docs = CorpusFolder(spark, data_dir).documents()
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )
