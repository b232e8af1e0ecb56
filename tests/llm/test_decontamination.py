"""Test the prefix-filtered join against a brute-force comparison of all document windows."""

from feedwell.llm import decontamination, queries
from feedwell.sql_checks import SqlChecks
from tests.llm.corpora import PASSAGE, create_corpus_df, prose
from tests.support.compare import assert_matches_sql, assert_same_rows

BENCHMARK_LEAKS_SQL = SqlChecks.load().statement("benchmark_leaks")


def test_matches_sql_on_sample_data(spark, sample_data):
    assert_matches_sql(
        queries.benchmark_leaks(spark, sample_data), BENCHMARK_LEAKS_SQL, sample_data
    )


def test_matches_sql_on_edge_cases_with_hot_keys_and_no_broadcast(
    spark, odd_corpus, hot_keys
):
    assert_matches_sql(
        queries.benchmark_leaks(spark, odd_corpus), BENCHMARK_LEAKS_SQL, odd_corpus
    )


def test_merges_overlapping_spans_and_ignores_partial_window_matches(spark):
    items = create_corpus_df(spark, ["a b c d e f", "f g"]).selectExpr(
        "concat('q', doc_id) item_id", "text"
    )
    texts = [
        "x a b c d e f g x x b c d e f",
        "c d e x b c d x a b c",
        "b c d e",
        "a b c d",
    ]
    leaks = decontamination.find_contamination(
        create_corpus_df(spark, texts), items, window_words=5
    ).collect()
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in leaks],
        [
            (0, 15, 12, [(1, 8), (10, 15)], ["q0", "q1"]),
            (1, 11, 0, [], []),
            (2, 4, 0, [], []),
            (3, 4, 0, [], []),
        ],
    )


def test_shared_passage_reports_all_item_ids_and_drops_document(spark):
    templated_df = create_corpus_df(
        spark, [f"{PASSAGE} question{n}" for n in range(50)]
    )
    items = templated_df.withColumnRenamed("doc_id", "item_id")
    docs = create_corpus_df(spark, [f"{prose(1)} {PASSAGE}", prose(2), None])
    leaks = decontamination.find_contamination(docs, items).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert_same_rows(leaks, [(0, 25, list(range(50))), (1, 0, []), (2, 0, [])])
    assert_same_rows(
        decontamination.drop_contaminated(docs, items), [(1, prose(2)), (2, None)]
    )
