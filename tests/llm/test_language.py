import re
from collections import Counter

import pytest
import regex

from daymark.llm import language, queries
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text


def build_ngram_profile(texts, profile_size):
    counts = Counter()
    for text in texts:
        lowercased = "".join(character.lower()[0] for character in text or "")
        for word, frequency in Counter(regex.findall(r"\p{L}+", lowercased)).items():
            for length in (1, 2, 3):
                for ngram in re.findall(f"(?=(.{{{length}}}))", f" {word} "):
                    counts[ngram] += frequency
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]


def predict_language(text, profiles, profile_size):
    doc_profile = build_ngram_profile([text], profile_size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else profile_size
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (len(doc_profile) * profile_size)


def test_profiles_and_predictions_match_reference_implementation(odd_docs):
    profiles = language.learn_profiles(odd_docs, size=50)
    assert profiles == {
        lang: build_ngram_profile(
            [doc.text for doc in EDGE_CASE_DOCS if doc.lang == lang], 50
        )
        for lang in ("aa", "bb")
    }
    predictions_df = language.identify_language(odd_docs, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(
        predictions_df.collect(),
        [
            (doc.doc_id, *predict_language(doc.text, profiles, 50))
            for doc in EDGE_CASE_DOCS
        ],
    )
    assert get_executed_plan(predictions_df).count("nearest_language(") == 1


def test_filter_drops_only_texts_without_letters_or_in_unknown_scripts(spark, odd_docs):
    profiles = language.learn_profiles(
        create_docs_df(
            spark,
            [Doc(1, generate_text(1, 500)), Doc(2, generate_text(2, 500, "bb"), "bb")],
        )
    )
    filtered_df = language.filter_by_language_score(
        odd_docs.filter("doc_id < 9"), profiles
    )
    assert filtered_df.columns == odd_docs.columns
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (doc_id, "score") for doc_id in (-5, 0, 5, 6, 7, 8)
    }
    assert language.filter_by_language_score(
        create_docs_df(spark, [Doc(1, "совсем другой язык")]), profiles
    ).isEmpty()


def test_empty_training_data_identifies_no_languages(no_docs, odd_docs):
    assert language.learn_profiles(no_docs) == {}
    assert language.identify_language(odd_docs, {}).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
    assert language.identify_language(no_docs, {"aa": ["a"]}).collect() == []


def test_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        language.learn_profiles(odd_docs)


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.predict_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang == row.lang_pred for row in held_out) > 0.97 * len(held_out)
