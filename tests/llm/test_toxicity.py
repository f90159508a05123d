import random

import numpy as np
import pytest

from gaugeline.llm.queries import toxicity_scores
from gaugeline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_extreme_values,
    fit_toxicity,
    find_maximal_segments,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, create_dataframe, rows_of

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Made-up words used in place of real toxic language.
TOXIC_WORDS = ["grobnak", "grobnik", "snurfel", "blagwit"]


def brute_force_segments(scores, start, stop):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    score, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *brute_force_segments(scores, start, a),
            (a, b, score),
            *brute_force_segments(scores, b, stop),
        ]
        if score > 0
        else []
    )


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(1500):
        scores, min_score = [
            rng.randint(-5, 4) for _ in range(rng.randrange(25))
        ], rng.randint(1, 6)
        expected = brute_force_segments(scores, 0, len(scores))
        best_score = max((score for *_, score in expected), default=0)
        assert find_maximal_segments(np.array(scores), min_score) == (
            [segment for segment in expected if segment[2] >= min_score],
            best_score,
        )


def test_segment_scan_stays_linear_on_decaying_alternating_scores():
    alternating_scores = np.arange(200_000, 0, -1) * np.resize([1, -1], 200_000)
    assert len(find_maximal_segments(alternating_scores, 1)[0]) == 100_000


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 5000, 5000)
    decay, log_k = fit_extreme_values(
        rng.gumbel((np.log(lengths) - 6) / 0.8, 1 / 0.8), lengths
    )
    assert (decay, log_k) == pytest.approx((0.8, -6), rel=0.05)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    corpus = [generate_text(n, 120) for n in range(200)]
    corpus += [
        " ".join(
            f"{generate_text(rng.random(), 20)} {word}"
            for word in rng.choices(TOXIC_WORDS, k=4)
        )
        for _ in range(40)
    ]
    corpus += [
        f"{n} the harmless herring swims, you grobnak snurfel" for n in range(30)
    ] + [None, None]
    labels = [(n, int(200 <= n <= 270)) for n in range(len(corpus))] + [
        (0, None),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, corpus)),
        create_dataframe(spark, labels, LABEL_SCHEMA),
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnak ka, SNURFEL", "blagwits ri grobnakish"]
    text = f"Ünï {generate_text(1, 3000)} {passages[0]} {generate_text(2, 60_000)} {passages[1]}!"
    ((prediction,),) = rows_of(documents(spark, [text]).select(model.judge("text")))
    assert [
        text[span["start"] : span["stop"]] for span in prediction["passages"]
    ] == passages
    assert (
        all(span["e_value"] < 1 for span in prediction["passages"])
        and prediction["score"] >= TOXICITY_THRESHOLD
    )


def test_keeps_clean_rows_edge_cases_and_benign_words_from_toxic_duplicates(
    spark, model
):
    clean_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(7, 40_000), "the harmless herring swims"]
        ),
        (None, "ka"),
        (3, "x"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, (99, " ".join(TOXIC_WORDS)), (None, " ".join(TOXIC_WORDS))],
        )
    )
    assert_rows(
        drop_toxic(docs, model), [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_drops_no_rows_without_toxic_training_examples(spark, labels):
    docs = documents(spark, ["ka ri", " ".join(TOXIC_WORDS)])
    model_without_positives = fit_toxicity(
        docs, create_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert drop_toxic(docs, model_without_positives).count() == 2
    assert drop_toxic(documents(spark, []), model_without_positives).isEmpty()
