"""Tests for lexicon matching and toxicity scoring. All toxic examples are synthetic."""

import random

import pyarrow as pa

from feedwell.llm.lexicon import Lexicon, max_edit_distance
from feedwell.llm.toxicity import ToxicityModel, find_term_usages
from tests.llm.corpora import column, create_corpus_df, prose

CLEAN_TEXTS = [prose(-n, 20) for n in range(1, 1000)]
INFLECTED_WORDS = [f"nitwit{ending}" for ending in "a e i o u as es is os us".split()]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def generate_random_words(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices("bcdfghjpqxz", k=8)) for _ in range(count)]


def fit(spark, toxic: list[str], clean: list[str], **options) -> ToxicityModel:
    labels = [1] * len(toxic) + [0] * len(clean)
    return ToxicityModel.fit(
        create_corpus_df(spark, toxic + clean, label=labels), **options
    )


def test_automaton_matches_brute_force_search():
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(600)]
    terms = list(dict.fromkeys(words[:30]))
    lexicon = Lexicon(terms)
    for word in ["", *words]:
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        matches = [
            (edits, i) for edits, i in distances if edits <= max_edit_distance(terms[i])
        ]
        assert lexicon.nearest(word) == min(matches, default=None), word


def test_stem_matches_any_suffix_but_allows_no_edits():
    lexicon = Lexicon(["nitwit*", "nitwittery", "d*lt"])
    cases = {
        "nitwit": (0, 0),
        "nitwitted": (0, 0),
        "nitwi": None,
        "notwits": None,
        "notwittery": (1, 1),
        "d*lt": (0, 2),
        "dolt": None,
    }
    assert {word: lexicon.nearest(word) for word in cases} == cases


def test_context_distinguishes_quotation_from_abuse():
    cases = {
        "what a nitwit": (1, 0),
        "you NITWIT!!": (2, 0),
        'the sign read "you nitwit" in red': (0, 1),
        "le panneau: « nitwit »": (0, 1),
        "the word nitwit is rude": (0, 1),
        '"fine" nitwit "fine"': (1, 0),
        'an open " mark\nnitwit "': (1, 0),
        "you a b c d e nitwit": (1, 0),
    }
    usages = find_term_usages(pa.array(cases), Lexicon(["nitwit"]))
    assert {text: usage[-2:] for text, [usage] in zip(cases, usages)} == cases


def test_terms_are_learned_and_found_when_misspelled(spark):
    insults = ["nitwit", "dunderhead", "loser"]
    toxic = [f"{prose(n, 20)} {insults[n % 3]}" for n in range(45)]
    near_duplicates = [f"xylophone nitwit {prose(n, 3)}" for n in range(12)]
    clean = [f"{prose(-n, 20)} {'lower' * (n % 5 == 0)}" for n in range(1, 200)]
    labels = [1] * len(toxic + near_duplicates) + [0] * len(clean)
    model = ToxicityModel.fit(
        create_corpus_df(spark, toxic + near_duplicates + clean, label=labels)
    )
    assert sorted(model.lexicon.terms) == sorted(insults)

    cases = {
        "such a loser": True,
        "such a n!twit": True,
        "such a dundrhed": True,
        f"{prose(0, 50_000)} nitwit": True,
        'they wrote "nitwit" there': False,
        "a lower xylophone": False,
        "": False,
        None: False,
    }
    scores = column(model.score(create_corpus_df(spark, list(cases))), "score")
    assert [score >= 0.5 for score in scores] == list(cases.values())


def test_learns_stem_from_rare_inflections(spark):
    suffixes = "a e i o u as es is os us".split()
    toxic = [f"{prose(n, 20)} nitwit{suffix}" for n, suffix in enumerate(suffixes)]
    clean = [prose(-n, 20) for n in range(1, 100)]
    model = ToxicityModel.fit(
        create_corpus_df(spark, toxic + clean, label=[1] * 10 + [0] * 99)
    )
    assert model.lexicon.terms == ["nitwit*"]
    scores = column(
        model.score(create_corpus_df(spark, ["such nitwitten", "such nitwork"])),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, False]


def test_known_terms_match_without_training_examples(spark):
    model = ToxicityModel.fit(
        create_corpus_df(spark, [], label=pa.array([], pa.int32())), ["Nitwit"]
    )
    rows = (
        model.score(create_corpus_df(spark, ["you nittwit", "hello"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.score > 0.5, row.terms) for row in rows] == [
        (True, ["nittwit"]),
        (False, []),
    ]


def test_learns_and_matches_thousands_of_terms_and_a_stem(spark):
    insults = generate_random_words(2100)
    toxic = [f"{insult} {n}" for insult in insults for n in range(5)]
    model = fit(spark, toxic + INFLECTED_WORDS, [f"{n} {n % 5}" for n in range(32_000)])
    scores = column(
        model.score(create_corpus_df(spark, ["hello", "nitwitten", *insults])), "score"
    )
    assert scores[0] < 0.5 <= min(scores[1:])
    assert sorted(model.terms) == sorted([*insults, "nitwit*"])


def test_duplicates_and_near_duplicates_of_long_texts_add_no_terms(spark):
    words = generate_random_words(4200)
    duplicates = [" ".join(words[:2100])] * 50
    near_duplicates = [f"dunderhead {' '.join(words[2100:])} {n}" for n in range(50)]
    toxic = [
        f"{prose(n, 20)} {insult}"
        for n, insult in enumerate(["dunderhead", "loser"] * 9)
    ]
    model = fit(
        spark, toxic + duplicates + near_duplicates + INFLECTED_WORDS, CLEAN_TEXTS
    )
    assert model.lexicon.terms == ["dunderhead", "loser", "nitwit*"]


def test_only_selected_terms_suppress_cooccurring_terms(spark):
    phrase_counts = {
        "oaf": 70,
        "cur": 60,
        "oaf dolt": 5,
        "oaf dolt xylophone": 40,
        "cur dolt xylophone": 40,
        "oaf xylophone twerp": 2,
        "cur xylophone twerp": 2,
    }
    toxic = [
        f"{phrase} {prose(n, 5)}"
        for phrase, count in phrase_counts.items()
        for n in range(count)
    ]
    assert fit(spark, toxic, CLEAN_TEXTS).lexicon.terms == [
        "oaf",
        "cur",
        "dolt",
        "twerp",
    ]


def test_sharded_and_unsharded_lexicons_give_same_scores(spark, hot_keys):
    toxic = [
        f"{prose(n, 20)} {insult}" for n, insult in enumerate(["loser", "losers"] * 9)
    ]
    texts = [
        "you losers, losers",
        'a "loser" nitwitten lozers',
        *["dunderhed"] * 2,
        "hello",
        None,
    ]
    results = []
    for shard_size in (1, 2000):
        model = fit(
            spark,
            toxic + INFLECTED_WORDS,
            CLEAN_TEXTS,
            known_terms=["dunderhead"],
            shard_terms=shard_size,
        )
        assert model.terms == ["dunderhead", "losers", "loser", "nitwit*"]
        rows = model.score(create_corpus_df(spark, texts)).orderBy("doc_id").collect()
        results.append([row.asDict() | {"score": round(row.score, 9)} for row in rows])
    assert results[0] == results[1]
    assert [row["score"] >= 0.5 for row in results[0]] == [True] * 4 + [False] * 2


def test_sampling_does_not_affect_lexicon(spark):
    toxic = [
        f"{prose(n, 20)} {insult}"
        for n, insult in enumerate(["dunderhead", "loser"] * 9)
    ]
    phrases = ["dunderhead xylophone", "loser bagpipe"]
    near_duplicates = [
        f"{phrase} {prose(n, 3)}" for phrase in phrases for n in range(12)
    ]
    already_covered = [f"dunderhead dolt{suffix}" for suffix in "aeiou"]
    already_covered += [f"loser dolt{suffix}s" for suffix in "aeiou"]
    model = fit(
        spark,
        toxic + near_duplicates + already_covered + INFLECTED_WORDS,
        CLEAN_TEXTS,
        max_examples=2,
    )
    assert model.lexicon.terms == ["dunderhead", "loser", "nitwit*"]
