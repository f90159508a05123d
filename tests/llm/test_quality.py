import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from gaugeline.llm.quality import (
    QualityRules,
    assess_quality,
    js_distance,
    build_language_references,
)
from gaugeline.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_dataframe, rows_of


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def collect_quality_results(spark, corpus, references, rules=QualityRules()):
    quality_col = assess_quality("text", references, rules).alias("quality")
    return [
        row[1]
        for row in sorted(
            rows_of(
                with_conflicting_columns(documents(spark, corpus)).select(
                    "doc_id", quality_col
                )
            )
        )
    ]


def test_js_distance_matches_known_values():
    distances = js_distance(
        np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_base_counts_for_edge_cases_and_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(100)]
    corpus = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z",
        "x y z",
        "a\n \na\n \na\r\n<b> $&",
        generate_text(0, 60_000),
    ]
    corpus += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:75] + unique_words[:25],
        )
    ]
    corpus.append(" ".join(unique_words[:74] + unique_words[:26]))
    results = collect_quality_results(spark, corpus, references=[])
    assert [tuple(row.values())[:6] for row in results] == list(
        map(base_counts, corpus)
    )
    assert [row["kept"] for row in results[-4:]] == [False, True, True, False]


def test_distance_filter_rejects_low_quality_texts_and_skips_short_texts(spark):
    syllables_by_lang = {"north": "ka ri to mu ne sa", "east": "ка ри то му не са"}
    rows = [
        (generate_text(n, 300, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(9)
    ]
    rows += [
        ("%%% " * 5000, "north"),
        (None, "north"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    references = build_language_references(
        with_conflicting_columns(
            create_dataframe(spark, rows, "text string, lang string")
        )
    )
    assert [reference.lang for reference in references] == ["east", "north"]

    clean_text = generate_text(99, 400, syllables_by_lang["north"])
    low_quality_texts = [
        clean_text.upper(),
        clean_text.replace(" ", "### "),
        generate_text(0, 400, "xe qi wo zu fy ba"),
    ]
    results = collect_quality_results(
        spark,
        [
            clean_text,
            generate_text(99, 60, syllables_by_lang["east"]),
            *low_quality_texts,
            "$$$",
        ],
        references,
        QualityRules(min_words=1),
    )
    assert [row["kept"] for row in results] == [True, True, False, False, False, True]
    assert [row["reference_lang"] for row in results[:2]] == ["north", "east"]
    assert results[4]["char_distance"] < 0.05 < 0.35 < results[4]["word_distance"]
    assert (
        results[5]["char_distance"]
        is results[5]["word_distance"]
        is results[5]["reference_lang"]
        is None
    )


def test_empty_input_has_no_references_or_quality_results(spark):
    assert (
        build_language_references(
            create_dataframe(spark, [], "text string, lang string")
        )
        == []
    )
    assert collect_quality_results(spark, [], references=[]) == []
