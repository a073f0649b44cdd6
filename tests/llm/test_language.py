"""Test language profiles and distances against a brute-force reference, and check accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter

import pytest
import regex

from tastemill.llm import queries
from tastemill.llm.language import LanguageProfiles
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_random_text


def build_ngram_profile(text: str, size: int) -> list[str]:
    padded = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]


def brute_force_predictions(rows: list[tuple], size: int, n_grams: int) -> list[tuple]:
    languages = sorted({row[2] for row in rows} - {None})
    profiles = {
        lang: build_ngram_profile(
            " ".join(row[1] or "" for row in rows if row[2] == lang), size
        )
        for lang in languages
    }

    def predict(text: str) -> tuple:
        if not regex.search(r"\p{L}", text):
            return "und", 0.0
        doc_profile = list(enumerate(build_ngram_profile(text, n_grams)))
        distance, lang = min(
            (
                sum(
                    abs(grams.index(gram) - rank) if gram in grams else size
                    for rank, gram in doc_profile
                ),
                lang,
            )
            for lang, grams in profiles.items()
        )
        return lang, 1 - distance / (len(doc_profile) * size)

    return [(doc_id, *predict(text or "")) for doc_id, text, *_ in rows]


def test_edge_case_predictions_minimize_out_of_place_distance(odd_docs):
    predicted = LanguageProfiles.fit(odd_docs, size=200).predict(odd_docs, n_grams=50)
    assert_same_rows(predicted, brute_force_predictions(EDGE_CASE_ROWS, 200, 50))


def test_uses_full_text_and_breaks_ties_alphabetically(spark):
    latin = make_random_text(1, 300, "abcde")
    greek = make_random_text(2, 300, "αβγδε")
    profiles = LanguageProfiles.fit(
        make_documents(spark, [(1, latin, "lb"), (2, latin, "la"), (3, greek, "el")])
    )
    docs = make_documents(
        spark,
        [(1, latin, "el"), (2, f"{latin} {make_random_text(3, 5_000, 'αβγδε')}", "la")],
    )
    assert_same_rows(
        profiles.predict(docs, carry=["lang"]).drop("score"),
        [("el", "la"), ("la", "el")],
    )


def test_predicts_undetermined_without_training_labels(no_docs, odd_docs):
    profiles = LanguageProfiles.fit(no_docs)
    assert profiles.predict(no_docs).isEmpty()
    assert_same_rows(profiles.predict(odd_docs, carry=()).distinct(), [("und", 0.0)])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageProfiles.fit(
            make_documents(
                spark, [(n, make_random_text(n, 50), str(n)) for n in range(3)]
            ),
            size=10,
            max_languages=2,
        )


def test_holdout_accuracy_meets_threshold(spark, medium_dir):
    scored = queries.document_languages(spark, medium_dir).join(
        queries.read_documents(spark, medium_dir), "doc_id"
    )
    n_held_out, accuracy = (
        scored.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert n_held_out > 200 and accuracy >= 0.98
