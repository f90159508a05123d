import pytest

from gaugeline.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    build_language_profiles,
)
from gaugeline.llm.queries import predicted_languages
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.tables import assert_rows, create_dataframe, rows_of

LABELLED_SCHEMA = "text string, lang string"
PROFILE_SCHEMA = "lang string, gram_length bigint, feature string, frequency double"
SYLLABLES = {
    "north": "ka ri to mu ne sa",
    "south": "zé gu ba do ri ne",
    "east": "ка ри то му",
}


def predict_languages(spark, model, corpus):
    predictions_df = with_conflicting_columns(documents(spark, corpus)).select(
        "doc_id", model.predict("text").alias("guess")
    )
    return [
        row[1:] for row in sorted(rows_of(predictions_df.select("doc_id", "guess.*")))
    ]


def test_profiles_contain_word_and_padded_ngram_frequencies(spark):
    train_df = create_dataframe(
        spark,
        [("Ab ab, b7", "x"), ("ab", "x"), (None, "x"), ("zz", None)],
        LABELLED_SCHEMA,
    )
    words = [("x", 0, "ab", 3 / 4), ("x", 0, "b", 1 / 4)]
    unigrams = [("x", 1, " ", 8 / 15), ("x", 1, "a", 3 / 15), ("x", 1, "b", 4 / 15)]
    bigrams = [
        ("x", 2, " a", 3 / 11),
        ("x", 2, "ab", 3 / 11),
        ("x", 2, "b ", 4 / 11),
        ("x", 2, " b", 1 / 11),
    ]
    assert_rows(
        build_language_profiles(train_df, longest_gram=2), words + unigrams + bigrams
    )


def test_backs_off_from_words_to_long_then_short_ngrams(spark):
    entries = [
        ("word", 0, "abc", 0.1),
        ("long", 2, "ab", 0.9),
        ("short", 1, "a", 0.9),
        ("short", 1, "b", 0.1),
    ]
    model = LanguageIdentifier(create_dataframe(spark, entries, PROFILE_SCHEMA))
    assert [
        lang for lang, _ in predict_languages(spark, model, ["ABC", "abd", "ba"])
    ] == ["word", "long", "short"]


def test_bounded_model_handles_unseen_words_and_edge_cases(spark):
    train_df = create_dataframe(
        spark,
        [
            (generate_text(n, 300, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for n in range(5)
        ],
        LABELLED_SCHEMA,
    )
    profiles_df = build_language_profiles(
        with_conflicting_columns(train_df), max_entries=150
    )
    assert (
        max(count for _, count in profiles_df.groupBy("gram_length").count().collect())
        <= 150
    )
    unseen_words = [
        generate_text(9, 8, syllables).replace(" ", "")
        for syllables in SYLLABLES.values()
    ]
    mostly_south = (
        generate_text(1, 20_000, SYLLABLES["north"])
        + " "
        + generate_text(2, 90_000, SYLLABLES["south"])
    )
    predictions = predict_languages(
        spark,
        LanguageIdentifier(profiles_df),
        [*unseen_words, mostly_south, "漢字", None, "", "12 ́!"],
    )
    assert [lang for lang, _ in predictions[:4]] == [*SYLLABLES, "south"]
    assert predictions[4][0] in SYLLABLES and predictions[4][1] == pytest.approx(
        1 / 3, abs=0.05
    )
    assert predictions[5:] == [("und", 0.0)] * 3


def test_scores_for_words_beyond_max_entries_match_unbounded_model(spark):
    rows = [
        (generate_text(n, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    train_df = create_dataframe(
        spark, [*rows, ("karitomunesa ka", "south")], LABELLED_SCHEMA
    )
    corpus = [
        "karitomunesa",
        "ka",
        "ri ne rine karitomunesa karitomunesa",
        rows[0][0],
        None,
        "12 !",
    ]
    expected = predict_languages(
        spark, LanguageIdentifier(build_language_profiles(train_df)), corpus
    )
    docs = documents(spark, [*corpus, (6, "каритомукари"), (6, "zégubadozégu")])
    predictions = sorted(
        rows_of(
            identify_languages(
                with_conflicting_columns(docs), train_df, max_entries=150
            )
        )
    )
    assert predictions[0][1] == "south"
    assert [row[1:] for row in predictions[:6]] == [
        (lang, pytest.approx(score)) for lang, score in expected
    ]
    assert [row[:2] for row in predictions[6:]] == [(6, "east"), (6, "south")]


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageIdentifier(
        build_language_profiles(create_dataframe(spark, [], LABELLED_SCHEMA))
    )
    assert predict_languages(spark, model, ["word"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []
