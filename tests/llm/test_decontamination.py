import random
import re

import pytest

from gaugeline.llm import decontamination
from gaugeline.llm.decontamination import MatchRules, drop_contaminated, find_leaks
from gaugeline.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, create_dataframe, rows_of


def make_benchmark(spark, items):
    return create_dataframe(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, computing the full DP table."""
    row = [0] * (len(text) + 1)
    for prefix_len, passage_char in enumerate(passage, 1):
        prev_row, row = row, [prefix_len]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def corrupt_text(text, rng, num_edits):
    """Apply up to `num_edits` random character insertions, deletions or substitutions."""
    characters = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(characters))
        characters[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "z"])
    return "".join(characters)


@pytest.mark.parametrize("edit_percent", [0, 10, 25])
def test_filter_has_no_false_negatives_within_edit_threshold(
    spark, monkeypatch, edit_percent
):
    monkeypatch.setattr(decontamination, "HITS_PER_STEP", 200)
    monkeypatch.setattr(decontamination, "ALIGNMENTS_PER_STEP", 16)
    rng = random.Random(edit_percent)

    def random_text(size):
        return "".join(rng.choices("abcd", k=size))

    items = [random_text(24), random_text(39), random_text(60), "ab" * 20]
    corpus = [
        random_text(n % 25)
        + corrupt_text(rng.choice(items), rng, n % 18)
        + random_text(n % 7)
        for n in range(150)
    ]
    distances = (
        (n, i, min_substring_edit_distance(item, text))
        for n, text in enumerate(corpus)
        for i, item in enumerate(items)
    )
    expected = [
        row for row in distances if row[2] <= len(items[row[1]]) * edit_percent // 100
    ]
    leaks_df = find_leaks(
        documents(spark, corpus), make_benchmark(spark, items), MatchRules(edit_percent)
    )
    assert expected
    assert_rows(leaks_df.groupBy("doc_id", "item_id").min("edits"), expected)


def test_finds_excerpts_at_any_offset(spark):
    rng = random.Random(0)
    items = ["".join(rng.choices("abcdefghijklmnop", k=size)) for size in (159, 800)]
    item_offsets = [
        (i, start) for i, item in enumerate(items) for start in range(len(item) - 79)
    ]
    corpus = [
        items[i][start : start + size] for size in (80, 71) for i, start in item_offsets
    ]
    leaks_df = find_leaks(documents(spark, corpus), make_benchmark(spark, items)).drop(
        "coverage"
    )
    assert_rows(leaks_df, [(n, i, 0, 80, 0) for n, (i, _) in enumerate(item_offsets)])


@pytest.mark.parametrize("edit_percent", [10, 25])
def test_edited_excerpt_detection_matches_brute_force_alignment(spark, edit_percent):
    rng = random.Random(edit_percent)
    item = "".join(rng.choices("abcdef", k=130))
    excerpts = (item[offset : offset + rng.randrange(18, 50)] for offset in range(110))
    corpus = [
        corrupt_text(text, rng, len(text) * edit_percent // 45) for text in excerpts
    ]

    def contains_matching_passage(text):
        for start in range(len(item)):
            row = [0] * (len(text) + 1)
            for prefix_len, passage_char in enumerate(
                item[start : start + 2 * len(text)], 1
            ):
                prev_row, row = row, [prefix_len]
                for j, text_char in enumerate(text):
                    row.append(
                        min(
                            prev_row[j] + (passage_char != text_char),
                            prev_row[j + 1] + 1,
                            row[-1] + 1,
                        )
                    )
                if prefix_len >= 20 and min(row) <= prefix_len * edit_percent // 100:
                    return True
        return False

    expected = [
        (n,) for n, text in enumerate(corpus) if contains_matching_passage(text)
    ]
    leaks_df = find_leaks(
        documents(spark, corpus),
        make_benchmark(spark, [item]),
        MatchRules(edit_percent, passage_chars=20),
    )
    assert 0 < len(expected) < len(corpus)
    assert_rows(leaks_df.select("doc_id").distinct(), expected)


def test_locates_leaks_ignoring_case_and_punctuation(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_BLOCK", 400)
    item = generate_text(0, 80)
    prefix = generate_text(1, 100_000) + " Ünï: "
    reformatted = item.upper().replace(" ", ",\n  ")
    corpus = [
        f"{prefix}{reformatted}!",
        f"{generate_text(2, 50)} {item[100:300]}",
        item[:60],
        item[60:120],
        *EDGE_CASE_TEXTS,
    ]
    leaks = sorted(
        rows_of(
            find_leaks(
                documents(spark, corpus, 1),
                make_benchmark(spark, [item, None, "", "ka", generate_text(3, 60)]),
            )
        )
    )
    assert [row[:2] for row in leaks] == [(0, 0), (1, 0)]
    assert leaks[0][2:] == (len(prefix), len(prefix) + len(reformatted), 0, 1.0)
    assert 0.2 < leaks[1][5] < 0.5


def test_drops_contaminated_rows_and_preserves_columns(spark):
    item = generate_text(0, 30)
    rows = [
        (1, item),
        (1, item),
        (2, generate_text(1, 30)),
        (2, generate_text(1, 30)),
        (3, None),
        (None, item),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)),
        make_benchmark(spark, [item, item]),
    )
    assert_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[2:5]])


@pytest.mark.parametrize(
    ("corpus", "items"),
    [([], [generate_text(0, 30)]), ([generate_text(0, 30)], []), ([None], [None])],
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, corpus, items):
    assert find_leaks(documents(spark, corpus), make_benchmark(spark, items)).isEmpty()
