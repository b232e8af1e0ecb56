"""Test language identification on two synthetic languages."""

import pytest

from feedwell.llm.language_id import LanguageIdentifier
from tests.llm.corpora import create_corpus_df, prose

LANGUAGES = ["aa", "bb"] * 20


@pytest.fixture(scope="module")
def examples(spark):
    return create_corpus_df(
        spark, [prose(n, lang=lang) for n, lang in enumerate(LANGUAGES)], lang=LANGUAGES
    )


def predict_languages(
    spark, model: LanguageIdentifier, texts
) -> list[tuple[str, bool]]:
    rows = model.identify(create_corpus_df(spark, texts)).orderBy("doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


def test_uses_full_text_and_rejects_text_without_letters(spark, examples):
    mostly_bb = f"{prose(-1, 3000)} {prose(-2, 9000, 'bb')}"
    texts = [prose(-3), prose(-4, lang="bb").upper(), mostly_bb, None, "", "123 €!"]
    expected = [("aa", False), ("bb", False), ("bb", False), *[("und", True)] * 3]
    assert predict_languages(spark, LanguageIdentifier.fit(examples), texts) == expected


def test_identifies_most_two_word_texts(spark, examples):
    texts = [prose(f"short {n}", 2, lang) for n, lang in enumerate(LANGUAGES)]
    predictions = predict_languages(spark, LanguageIdentifier.fit(examples), texts)
    assert (
        sum(
            prediction == (lang, False)
            for prediction, lang in zip(predictions, LANGUAGES)
        )
        >= 36
    )


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_model = LanguageIdentifier(
        dict.fromkeys(["aa", "ab"], prose(0, 2000).encode())
    )
    assert predict_languages(spark, tied_model, [prose(1)]) == [("aa", True)]


def test_single_language_model_rejects_others_and_empty_model_rejects_all(spark):
    model = LanguageIdentifier({"aa": prose(0, 2000).encode()})
    assert predict_languages(spark, model, [prose(1), prose(1, lang="bb")]) == [
        ("aa", False),
        ("aa", True),
    ]
    assert predict_languages(spark, LanguageIdentifier({}), [prose(1)]) == [
        ("und", True)
    ]


def test_dictionaries_are_bounded_and_invariant_to_duplicates_and_partitioning(
    examples,
):
    model = LanguageIdentifier.fit(examples, dictionary_bytes=2048)
    assert all(1024 < len(content) < 2100 for content in model.dictionaries.values())
    assert (
        LanguageIdentifier.fit(examples.union(examples).repartition(3), 2048) == model
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageIdentifier.fit(examples, max_languages=1)
