import random
from itertools import combinations

import pytest

from gaugeline.llm import jaccard, texts
from gaugeline.llm.jaccard import all_jaccard_links, drop_near_duplicates, jaccard_join
from gaugeline.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def similar_pairs(shingle_sets, percent):
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            yield a, b, overlap


def brute_force_clusters(rows, n=5, percent=80):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in similar_pairs(shingle_sets, percent):
        low, high = sorted((component[a], component[b]))
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component[doc_id])
        for doc_id in shingle_sets
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "new", "two more", f"own{rng.random()}"]
        )
    return " ".join(words)


def assert_clusters(spark, corpus, **kwargs):
    result = jaccard_join(documents(spark, corpus), **kwargs)
    assert_rows(
        result.documents.drop("representative_id"),
        brute_force_clusters(enumerate(corpus), **kwargs),
    )
    return result


def test_clusters_threshold_ties_transitive_chains_and_edge_cases(spark):
    words = [f"w{n}" for n in range(400)]
    long_text = generate_text(0, 50_000)
    boundary_texts = [" ".join(words[:size]) for size in (104, 84, 67)]
    chain = [" ".join(words[start : start + 60]) for start in range(200, 300, 5)]
    corpus = [
        *boundary_texts,
        *chain,
        "One  Two",
        "one\ttwo",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]
    result = assert_clusters(spark, corpus)
    assert_rows(result.links.filter("a < 3"), [(0, 1, 80, 0.8)])


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (1, 50)])
def test_clusters_of_randomly_edited_texts_match_brute_force(
    spark, monkeypatch, n, percent
):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(jaccard, "NGRAMS_PER_FRAGMENT", 500)
    rng = random.Random(n)
    corpus = [
        f"{generate_text('header', 25)} {generate_text(seed, 40 + 10 * seed)}"
        for seed in range(6)
    ]
    for _ in range(250):
        corpus.append(apply_random_edits(rng.choice(corpus), rng, rng.randrange(5)))
    assert_clusters(spark, corpus, n=n, percent=percent)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    result = jaccard_join(
        documents(spark, [apply_random_edits(base_text, rng, 1) for _ in range(1500)])
    )
    assert_rows(result.documents.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) < 30 * 1500


def test_all_links_and_link_counts_match_brute_force(spark):
    rng, corpus = random.Random(0), [generate_text(seed, 250) for seed in range(3)]
    for _ in range(120):
        corpus.append(apply_random_edits(rng.choice(corpus), rng, rng.randrange(3)))
    corpus += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shingle_sets = [shingles(text, 5) for text in corpus]
    pairs = list(similar_pairs(dict(enumerate(shingle_sets)), 80))
    representatives = set(map(shingle_sets.index, shingle_sets))
    links = [(a, b, overlap) for a, b, overlap in pairs if {a, b} <= representatives]
    assert len(pairs) > len(links) > len(representatives)

    result = all_jaccard_links(with_conflicting_columns(documents(spark, corpus)))
    assert_rows(result.links.drop("jaccard"), links)
    expected = [
        (*row, sum(row[0] in pair[:2] for pair in pairs))
        for row in brute_force_clusters(enumerate(corpus))
    ]
    assert_rows(result.documents.drop("representative_id"), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 80)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, None),
        (10, None),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in [rows[1], *rows[3:5]]]
    )


@pytest.mark.parametrize("join", [jaccard_join, all_jaccard_links])
def test_empty_input_has_no_clusters(spark, join):
    result = join(documents(spark, []))
    assert result.documents.isEmpty() and result.links.isEmpty()
