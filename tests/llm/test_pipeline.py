"""Tests for the end-to-end pipeline and the contracts shared by all operators."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from feedwell.llm import pii, queries, secret_scan
from feedwell.llm.corpus import CorpusFolder
from feedwell.llm.language_model import LanguageModel
from feedwell.llm.lexicon import Lexicon
from feedwell.llm.quality_classifier import QualityClassifier
from feedwell.llm.quality_rules import QualityRules
from feedwell.llm.toxicity import ToxicityModel
from feedwell.session import spill
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    PASSAGE,
    SCHEMAS,
    create_corpus_df,
    prose,
    write_corpus,
)
from tests.support.compare import assert_same_rows

SCORE_COLUMNS = "doc_id held_out score predicted"
COLUMNS = {
    queries.near_duplicate_groups: "doc_id fingerprint component_id",
    queries.toxicity_scores: SCORE_COLUMNS,
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept log_ratio"
    ),
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.benchmark_leaks: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.detected_languages: "doc_id held_out lang_pred score margin rejected",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.quality_scores: SCORE_COLUMNS,
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.text_likelihoods: "doc_id held_out n_tokens n_known train_tokens base_score score",
    corpus_pipeline.run: "doc_id text lang source n_chars ids n_tokens lossless",
}
# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "row key rank first count label score spans masked rejected fingerprint _scratch _salt a.b"


def with_conflicting_columns(docs_df):
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS.split()}
    return docs_df.withColumns(extra_columns | {"value": create_map(lit("k"), lit(1))})


@pytest.fixture(scope="module")
def on_empty(spark, empty_corpus):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            q: pool.submit(lambda q: q(spark, empty_corpus).toArrow(), q)
            for q in COLUMNS
        }


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_tables_give_empty_results(on_empty, query):
    result = on_empty[query].result()
    assert (result.num_rows, result.column_names) == (0, COLUMNS[query].split())


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.detected_languages],
)
def test_every_edge_case_row_is_scored(spark, odd_corpus, hot_keys, query):
    rows = query(spark, odd_corpus).collect()
    assert_same_rows([row[:1] for row in rows], [doc[:1] for doc in EDGE_CASE_DOCS])
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


def test_pipeline_applies_every_stage(spark, tmp_path):
    languages = ["aa", "bb"] * 10
    clean_docs = [(n, prose(n, lang=lang), lang) for n, lang in enumerate(languages)]
    pii_doc = (30, f"{prose('private')} ann@example.com", None)
    dropped_docs = [
        (31, "12345", "aa"),
        (32, clean_docs[0][1], "aa"),
        (33, f"{prose(33)} {PASSAGE}", "aa"),
    ]
    corpus_dir = write_corpus(
        tmp_path, [*clean_docs, pii_doc, *dropped_docs], benchmark=[(1, PASSAGE)]
    )
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    masked_doc = (30, f"{prose('private')} [EMAIL]", None)
    assert_same_rows([row[:3] for row in rows], [*clean_docs, masked_doc])
    assert all(
        r.lossless and (r.n_chars, r.n_tokens) == (len(r.text), len(r.ids))
        for r in rows
    )


@pytest.mark.parametrize(
    ("stage", "null_texts", "rows_of_id_50", "unnamed_rows"),
    [
        (corpus_pipeline.keep_clear_languages, 0, 3, 2),
        (corpus_pipeline.drop_near_duplicates, 1, 1, 1),
        (corpus_pipeline.drop_benchmark_leaks, 2, 3, 3),
        (corpus_pipeline.mask_personal_data, 2, 3, 3),
        (corpus_pipeline.encode_tokens, 2, 3, 3),
    ],
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_corpus, hot_keys, stage, null_texts, rows_of_id_50, unnamed_rows
):
    docs_df = spill(
        with_conflicting_columns(CorpusFolder(spark, odd_corpus).documents())
    )
    result_df = stage(spark, docs_df, odd_corpus)
    assert result_df.drop("ids", "n_tokens", "lossless").dtypes == docs_df.dtypes
    rows = result_df.collect()
    extra_slice = slice(len(SCHEMAS["documents"]), len(docs_df.columns))
    assert all(
        row[extra_slice] == (*CONFLICTING_COLUMNS.split(), {"k": 1}) for row in rows
    )
    ids = [row.doc_id for row in rows]
    texts = [row.text for row in rows]
    actual = (texts.count(None), ids.count(50), ids.count(None))
    assert actual == (null_texts, rows_of_id_50, unnamed_rows)


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (ToxicityModel(Lexicon(["nitwit"]), frozenset(), np.ones(4)).score, {"score"}),
        (QualityRules(np.zeros(8)).apply, set()),
        (QualityClassifier.untrained(np.random.default_rng(0)).score, {"score"}),
        (secret_scan.find_secrets, {"spans"}),
        (pii.find_personal_data, {"spans"}),
    ],
)
def test_operators_overwrite_only_output_columns_even_with_invalid_utf8(
    spark, operator, replaced
):
    docs_df = create_corpus_df(spark, [""]).withColumn(
        "text", lit(b"a\xff 1").cast("string")
    )
    [row] = (
        operator(with_conflicting_columns(docs_df)).drop("text").toArrow().to_pylist()
    )
    assert {
        name for name in CONFLICTING_COLUMNS.split() if row[name] != name
    } == replaced


def test_language_model_ignores_extra_columns(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, ["a b a"]))
    assert LanguageModel.fit(docs_df, phases=1).score(docs_df).first()[:3] == (0, 4, 4)


class TestOnSampleData:
    @pytest.fixture
    def run(self, spark, sample_data):
        def run_with_labels(query, scale: str = "sf0.01") -> pd.DataFrame:
            corpus_dir = Path(sample_data).with_name(scale)
            docs, labels = (
                pd.read_parquet(corpus_dir / f"{t}.parquet") for t in list(SCHEMAS)[:2]
            )
            result = query(spark, str(corpus_dir)).toArrow().to_pandas()
            return result.merge(docs.merge(labels, how="left"))

        return run_with_labels

    def test_held_out_language_accuracy(self, run):
        rows = run(queries.detected_languages).query("held_out")
        assert (
            rows.lang_pred == rows.lang
        ).mean() >= 0.96 and rows.rejected.mean() <= 0.03

    @pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
    def test_held_out_toxicity_recall_per_class(self, run, size):
        rows = (
            run(queries.toxicity_scores, size).query("held_out").dropna(subset="toxic")
        )
        assert (rows.predicted == rows.toxic).groupby(rows.toxic).mean().min() >= 0.8

    def test_held_out_quality_recall_per_class(self, run):
        rows = run(queries.quality_scores).query("held_out").dropna(subset="quality")
        assert (rows.predicted == rows.quality).groupby(
            rows.quality
        ).mean().min() >= 0.8

    def test_likelihood_ratio_filter_matches_labels(self, run):
        rows = (
            run(queries.quality_verdicts)
            .query("not base_failed")
            .dropna(subset="quality")
        )
        assert (rows.kept == rows.quality).groupby(rows.quality).mean().min() >= 0.95

    def test_network_outperforms_unigram_baseline_on_held_out_texts(self, run):
        rows = run(queries.text_likelihoods).query("held_out")
        assert (rows.score - rows.base_score).sum() / rows.n_tokens.sum() >= 0.1
