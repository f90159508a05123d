import hashlib
import random
import re
import string
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from gaugeline.llm import repeats, suffix_index, texts
from gaugeline.llm.queries import repeated_passages
from gaugeline.llm.repeats import find_repeats, find_indexed_repeats, remove_repeats
from gaugeline.llm.suffix_index import SuffixIndex
from gaugeline.llm.tables import prepare_texts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.costs import count_rows_shuffled
from tests.support.tables import assert_rows, rows_of


def repeated_bytes(corpus, length):
    """Yield each text's bytes and a mask of its repeated bytes, found by counting every `length`-byte window."""
    encoded = [(text or "").encode() for text in corpus]
    counts = Counter(
        hash(data[start : start + length])
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
        yield data, mask


def repeated_bytes_or_words(corpus, length, min_words):
    """Return the `repeated_bytes` masks, also marking repeated word sequences extended both ways while they match."""
    masked_texts = list(repeated_bytes(corpus, length))
    occurrences = defaultdict(list)
    for n, (data, _) in enumerate(masked_texts):
        word_matches = list(re.finditer(rb"\S+", data))
        for first, last in zip(word_matches, word_matches[min_words - 1 :]):
            start, stop = first.end() - 1, last.start() + 1
            occurrences[hash(data[start:stop])].append((data, n, start, stop))
    for duplicates in (group for group in occurrences.values() if len(group) > 1):
        forward = sorted(
            (data[start : stop + length], n, start)
            for data, n, start, stop in duplicates
        )
        backward = sorted(
            (data[max(start - length, 0) : stop][::-1], n, stop)
            for data, n, start, stop in duplicates
        )
        for contexts, is_reversed in ((forward, False), (backward, True)):
            for pair in pairwise(contexts):
                prefix_len = len(commonprefix([context for context, *_ in pair]))
                for _, n, anchor in pair:
                    start = anchor - prefix_len if is_reversed else anchor
                    masked_texts[n][1][start : start + prefix_len] = b"\1" * prefix_len
    return [mask for _, mask in masked_texts]


def mask_to_spans(mask):
    runs = (
        list(run)
        for is_covered, run in groupby(range(len(mask)), mask.__getitem__)
        if is_covered
    )
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def expected_spans(corpus, length):
    return {
        n: mask_to_spans(mask)
        for n, (_, mask) in enumerate(repeated_bytes(corpus, length))
        if any(mask)
    }


def test_default_min_repeat_length_is_400_bytes(spark):
    at_threshold = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    passage = generate_text(3, 100)
    split_text = generate_text(4, 200)[:600]
    corpus = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        f"{passage}X{passage}",
        split_text[:300],
        split_text[300:],
    ]
    corpus += [
        split_text,
        "y" * 400,
        "z" * 401,
        "tick tock " * 20_000,
        generate_text(5, 30_000) + passage,
        *EDGE_CASE_TEXTS,
    ]
    expected = expected_spans(corpus, 400)
    assert expected[0] == [{"start": 1, "stop": 401}] and sorted(expected) == [
        0,
        1,
        4,
        9,
        10,
        11,
    ]
    assert dict(rows_of(find_repeats(documents(spark, corpus)))) == expected


def test_frequent_and_overlapping_repeats_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", 1500)
    monkeypatch.setattr(suffix_index, "WINDOWS_PER_STEP", 50)
    monkeypatch.setattr(suffix_index, "PERIODIC_STRETCH", 16)
    monkeypatch.setattr(texts, "CHUNK_BYTES", 300)
    rng = random.Random(0)

    def random_text(size):
        return "".join(rng.choices("aaabé", k=rng.randrange(size)))

    passages = ["the hot passage", "a passage that is long enough", ""]
    corpus = [
        random_text(30) + rng.choice(passages) + random_text(30) for _ in range(300)
    ]
    assert dict(
        rows_of(find_repeats(documents(spark, corpus), 20, batches=3))
    ) == expected_spans(corpus, 20)


def test_removal_by_word_count_matches_brute_force(spark):
    rng = random.Random(1)
    corpus = [
        "".join(rng.choices("aaabbc   \n", k=rng.randrange(60))) for _ in range(200)
    ]
    corpus += ["x y " * 30, "p q r s", "t" * 40 + "p q r s" + "u" * 9, " ", ""]
    spans = [
        (n, a, b)
        for n, text in enumerate(corpus)
        for b in range(len(text) + 1)
        for a in range(b)
    ]
    counts = Counter(corpus[n][a:b] for n, a, b in spans)
    removed_positions = [set() for _ in corpus]
    for n, a, b in spans:
        if counts[corpus[n][a:b]] > 1 and (
            b - a >= 12 or len(corpus[n][a:b].split()) >= 4
        ):
            removed_positions[n].update(range(a, b))
    remaining = {
        n: "".join(
            char for pos, char in enumerate(text) if pos not in removed_positions[n]
        )
        for n, text in enumerate(corpus)
    }
    result = remove_repeats(
        documents(spark, corpus), min_length=12, batches=1, min_words=4
    )
    assert dict(rows_of(result)) == {
        n: text for n, text in remaining.items() if text or not removed_positions[n]
    }


@pytest.mark.parametrize(("words", "length"), [(2, 9), (9, 30), (51, 400)])
def test_removes_exact_byte_spans_of_frequent_and_periodic_word_sequences(
    spark, monkeypatch, words, length
):
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", 1500)
    rng = random.Random(words)
    frequent_passage = generate_text("hot", words + 6, "a b c d")

    def random_text():
        return "".join(rng.choices("aaabbcdefg    \n", k=rng.randrange(length)))

    corpus = [
        random_text()
        + frequent_passage[rng.randrange(20) : -rng.randrange(1, 20)]
        + random_text()
        for _ in range(150)
    ]
    corpus += [
        "x y " * 3000,
        " ".join("z" * words),
        " ".join("w" * (words + 1)),
        corpus[0],
        " ",
        "",
    ]
    masks = repeated_bytes_or_words(corpus, length, words)
    remaining = [
        "".join(char for char, is_repeated in zip(text, mask) if not is_repeated)
        for text, mask in zip(corpus, masks)
    ]
    result = remove_repeats(
        documents(spark, corpus), length, batches=1, min_words=words
    )
    assert dict(rows_of(result)) == {
        n: text for n, text in enumerate(remaining) if text or not corpus[n]
    }


def test_removal_by_word_count_shuffles_far_fewer_rows_than_words(spark):
    docs = documents(spark, [generate_text(n, 5000) for n in range(10)])
    assert (
        count_rows_shuffled(
            spark, lambda: remove_repeats(docs, batches=1, min_words=51).count()
        )
        < 50_000 / 5
    )


def test_reports_repeats_over_50_words_even_under_400_bytes(spark, tmp_path):
    single_letters = " ".join(string.ascii_letters[:51])
    short_words = generate_text(1, 55)
    fifty_words = generate_text(2, 50)
    unspaced = generate_text(3, 100).replace(" ", "")[:400]
    assert len(single_letters) == 101 and max(len(short_words), len(fifty_words)) < 400
    passages = [single_letters, short_words, fifty_words, unspaced]
    corpus = [
        template.format(passage)
        for passage in passages
        for template in ("<{}>", "({})")
    ]
    documents(spark, [*corpus, None]).write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_passages(spark, str(tmp_path))
    expected = [(0, 0, corpus[0], 101, "<>"), (1, 0, corpus[1], 101, "()")]
    expected += [
        (2, 0, corpus[2], len(short_words), "<>"),
        (3, 0, corpus[3], len(short_words), "()"),
    ]
    expected += [(4, 0, corpus[4], 0, corpus[4]), (5, 0, corpus[5], 0, corpus[5])]
    expected += [
        (6, 400, "<>", 400, "<>"),
        (7, 400, "()", 400, "()"),
        (8, 0, "", 0, ""),
    ]
    assert_rows(
        result["doc_id", "n_removed", "text", "n_repeated", "unrepeated_text"], expected
    )


def test_distinguishes_windows_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        repeats, "window_hashes", lambda data, *_: np.zeros(len(data), np.uint64)
    )
    is_repeated, is_first = repeats._find_duplicate_windows(
        np.frombuffer(b"abXab", np.uint8), np.arange(4), 2
    )
    assert (is_repeated.tolist(), is_first.tolist()) == (
        [True, False, False, True],
        [True, True, True, False],
    )


def test_index_merges_equal_size_levels_and_persists_across_reopen(
    spark, tmp_path, settings, capsys
):
    corpus = [
        f"{generate_text(n, 30)} {generate_text(f'shared {n % 3}', 20)}"
        for n in range(5)
    ]
    docs = prepare_texts(documents(spark, corpus))
    level_sizes = []
    for batches in (range(3), range(3, 5)):
        with SuffixIndex(
            spark, str(tmp_path / "the index"), min_length=50, buckets=2
        ) as index:
            for n in batches:
                index.add(docs.filter(f"doc_id = {n}"))
                level_sizes.append([level.batches for level in index.levels])
            index.merge_scan(*index.levels).explain()
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert dict(rows_of(find_indexed_repeats(index, docs))) == expected_spans(
        corpus, 50
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffixes")
    ]


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    passage = generate_text(0, 10)
    rows = [
        (1, f"é{passage}é one"),
        (2, f"ũ{passage}è two"),
        (3, passage),
        (4, None),
        (None, "no id"),
    ]
    rows += [(5, "listed twice "), (5, "listed twice "), (6, "a"), (6, "b")]
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_length=12, batches=1
    )
    expected = [(1, " one"), (2, " two"), (4, None), (5, "listed twice "), (6, "b")]
    assert_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in expected])


@pytest.mark.parametrize("corpus", [[], [None]], ids=["no rows", "no text"])
def test_empty_corpus_has_no_repeats(spark, corpus):
    assert find_repeats(documents(spark, corpus)).isEmpty()
