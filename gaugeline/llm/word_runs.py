"""Detect repeated passages that have many words but few bytes.

Words are byte sequences delimited by ASCII whitespace, and a passage may start or end mid-word. Every passage of
n words therefore contains a *core*: the span from the last byte of its first word to the first byte of its last.
Identical cores are grouped by a 128-bit fingerprint, then extended for as long as the surrounding bytes match.

Nearly every word starts a core, which is too many to shuffle. As in the suffix index, each core is represented by
its *head* (a minimizer): the n-gram of whole words with the lowest hash. Identical cores have identical heads and
adjacent cores usually share one, so only segments of cores with a duplicate head are compared. No repeat is missed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gaugeline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    raw_bytes,
    run_offsets,
    run_starts,
    hash_strings,
    window_hashes,
)
from gaugeline.llm.suffix_index import PERIODIC_STRETCH
from gaugeline.llm.tables import materialise_table, task_count
from gaugeline.llm.texts import SPACE, chunk_slices

# Longer heads are shared by fewer adjacent cores; shorter heads produce more false positives.
HEAD_WORDS = 10

CORES_PER_BUCKET = 1 << 16

_SPAN = ["doc_id", "start", "stop"]
_CONTENT = ["fingerprint", "before", "after"]
_SPAN_SCHEMA = "doc_id bigint, start int, stop int"
_CORE_SCHEMA = f"{_SPAN_SCHEMA}, fingerprint binary, before binary, after binary"
_STRETCH_SCHEMA = f"head_hash bigint, salt int, {_SPAN_SCHEMA}, matched boolean"


class _CoreLocations(NamedTuple):
    """The first word index, row index and byte range of each core.

    `before` and `after` are the context lengths in bytes. Anything beyond them is covered by an adjacent core.
    """

    first: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_word_byte & is_boundary[:-1]),
        np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
    )


def _locate_cores(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray, words: int, length: int
) -> _CoreLocations:
    """Locate the cores shorter than `length` bytes, given all word boundaries."""
    first_word = np.flatnonzero(starts[words - 1 :] - stops[: 1 - words] + 2 < length)
    row = np.searchsorted(offsets, starts[first_word], side="right") - 1
    within_row = starts[first_word + words - 1] < offsets[row + 1]
    first_word = first_word[within_row]
    row = row[within_row]
    begin = stops[first_word] - 1
    end = starts[first_word + words - 1] + 1
    before = begin - np.maximum.reduce(
        [np.append(0, stops)[first_word], offsets[row], end - length]
    )
    after = (
        np.minimum.reduce(
            [
                np.append(starts, offsets[-1])[first_word + words],
                offsets[row + 1],
                begin + length,
            ]
        )
        - end
    )
    return _CoreLocations(first_word, row, begin, end, before, after)


def _select_heads(
    data: np.ndarray, starts: np.ndarray, first_word: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each core's head.

    Two-word cores contain no whole word, so they all share the same head.
    """
    ngram_size = min(HEAD_WORDS, (words - 1) // 2)
    if not ngram_size or not len(first_word):
        return np.zeros(len(first_word), np.int64), starts[first_word]
    hashes = window_hashes(
        hash_strings(to_binary_array(data, starts)), ngram_size, np.uint64
    ).view(np.int64)
    minima = hashes >> 31 << 31 | np.arange(len(hashes))
    width = 1
    target_width = words - ngram_size - 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    head_indices = minima[first_word + 1] & 0x7FFFFFFF
    return hashes[head_indices], starts[head_indices]


def _build_chunk_segments(
    chunk: pa.RecordBatch, words: int, length: int
) -> pa.RecordBatch:
    """Merge consecutive cores with the same head into segments, flagging heads that repeat within the chunk."""
    data, offsets = raw_bytes(chunk["text"])
    starts, stops = _find_word_boundaries(data, offsets)
    first_word, row, begin, end, before, after = _locate_cores(
        starts, stops, offsets, words, length
    )
    heads, head_start = _select_heads(data, starts, first_word, words)
    segment_offsets = run_offsets(
        row, heads, (head_start - offsets[row]) // PERIODIC_STRETCH
    )
    order = np.argsort(heads[segment_offsets[:-1]], kind="stable")
    first_core = segment_offsets[:-1][order]
    last_core = segment_offsets[1:][order] - 1
    heads, row = heads[first_core], row[first_core]

    # Only the first segment per head needs to match across chunks. Salt the rest to avoid skew from hot passages.
    is_first = run_starts(heads)
    columns = {
        "head_hash": heads,
        "salt": np.where(is_first, 0, np.arange(len(heads))).astype(np.int32),
        "doc_id": chunk["doc_id"].take(row),
        "start": (begin[first_core] - before[first_core] - offsets[row]).astype(
            np.int32
        ),
        "stop": (end[last_core] + after[last_core] - offsets[row]).astype(np.int32),
        "matched": ~is_first
        | np.roll(~is_first, -1)
        | (head_start[first_core] != head_start[last_core]),
    }
    return pa.record_batch(columns)


def _build_segments(
    words: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield _build_chunk_segments(batch[row_slice], words, length)


def find_word_run_matches(texts: DataFrame, min_words: int, length: int) -> DataFrame:
    """Return (head_hash, doc_id, start, stop) for the segments whose head occurs more than once.

    `texts` is the output of `prepare_texts`. Every repeated core shorter than `length` bytes falls within a returned
    segment, and all its occurrences have the same `head_hash`.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")
    segments = texts.mapInArrow(
        partial(_build_segments, min_words, length), _STRETCH_SCHEMA
    )
    with_counts = segments.withColumn(
        "same_head", F.count("*").over(Window.partitionBy("head_hash", "salt"))
    )
    return with_counts.filter("matched OR same_head > 1").select("head_hash", *_SPAN)


def _extract_cores(
    segments: pa.Table, words: int, length: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the cores shorter than `length` bytes and the segment index of each.

    The `before` and `after` context bytes are ordered outwards from the core, so `before` is reversed.
    """
    data, offsets = raw_bytes(segments["content"].combine_chunks())
    _, row, begin, end, before, after = _locate_cores(
        *_find_word_boundaries(data, offsets), offsets, words, length
    )
    text = data.tobytes()
    shift = segments["start"].to_numpy()[row] - offsets[row]
    fingerprints = [
        xxh3_128_digest(text[start:stop])
        for start, stop in zip(begin.tolist(), end.tolist())
    ]
    columns = {
        "doc_id": segments["doc_id"].take(row),
        "start": (shift + begin).astype(np.int32),
        "stop": (shift + end).astype(np.int32),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "before": to_binary_array(
            data[-concat_ranges(1 - begin, before)], lengths_to_offsets(before)
        ),
        "after": to_binary_array(
            data[concat_ranges(end, after)], lengths_to_offsets(after)
        ),
    }
    return pa.table(columns), row


def _longest_common_prefix_lengths(groups: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Return the length of the longest prefix that each string shares with another string in its group."""
    keys = pa.table({"group": groups, "string": strings})
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    data, offsets = raw_bytes(strings.take(order))
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:]) * (np.diff(groups[order]) == 0)
    pair = offsets_to_row_indices(lengths_to_offsets(lcp))
    position = concat_ranges(np.zeros_like(lcp), lcp)
    is_mismatch = data[offsets[pair] + position] != data[offsets[pair + 1] + position]
    np.minimum.at(lcp, pair[is_mismatch], position[is_mismatch])
    max_lcp = np.zeros(len(order), np.int64)
    max_lcp[order] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return max_lcp


def _find_repeated_spans(cores: pa.Table) -> pa.Table:
    """Extend duplicate cores over their matching context and return the merged spans."""
    groups = (
        cores["fingerprint"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.bincount(groups)[groups] > 1
    cores = cores.filter(is_duplicate)
    groups = groups[is_duplicate]
    if not len(cores):
        return cores.select(_SPAN)
    doc_ids, doc_index = np.unique(cores["doc_id"].to_numpy(), return_inverse=True)
    starts = np.sort(
        doc_index << 32
        | cores["start"].to_numpy()
        - _longest_common_prefix_lengths(groups, cores["before"].combine_chunks())
    )
    stops = np.sort(
        doc_index << 32
        | cores["stop"].to_numpy()
        + _longest_common_prefix_lengths(groups, cores["after"].combine_chunks())
    )
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    return pa.table(
        [doc_ids[starts >> 32], starts.astype(np.int32), stops.astype(np.int32)],
        names=_SPAN,
    )


def _compare_bucket(words: int, length: int, bucket: pa.Table) -> pa.Table:
    """Return the repeated spans within a bucket, plus the cores that still need a cross-bucket comparison.

    Cores are returned only for heads that were split across buckets, and are deduplicated.
    """
    content_ids = (
        bucket["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    segments = bucket.append_column(
        "stop",
        pc.add(bucket["start"], pc.binary_length(bucket["content"]).cast("int32")),
    )
    cores, row = _extract_cores(bucket.take(first_indices), words, length)
    split_cores = cores.filter(bucket["is_split"].to_numpy()[first_indices][row])
    indexed_cores = split_cores.append_column(
        "row", pa.array(np.arange(len(split_cores)))
    )
    distinct_indices = indexed_cores.group_by(_CONTENT, use_threads=False).aggregate(
        [("row", "min")]
    )["row_min"]
    results = [
        split_cores.take(distinct_indices),
        segments.select(_SPAN).filter(counts[content_ids] > 1),
        _find_repeated_spans(cores),
    ]
    return pa.concat_tables(results, promote_options="default")


def find_repeated_word_runs(
    segments: DataFrame, min_words: int, length: int
) -> DataFrame:
    """Return (doc_id, start, stop) for the spans within repeated passages of at least `min_words` words.

    `segments` holds the results of `find_word_run_matches` as (bucket, is_split, doc_id, start, content). The spans
    may overlap. They cover all such passages shorter than `length` bytes; the rest are left to the byte-level search.
    """

    def compare(bucket: pa.Table) -> pa.Table:
        return _compare_bucket(min_words, length, bucket)

    compared = materialise_table(
        segments.groupBy("bucket").applyInArrow(compare, _CORE_SCHEMA)
    )
    resolved = compared.filter("fingerprint IS NULL").select(_SPAN)
    pending = compared.filter("fingerprint IS NOT NULL")
    num_buckets = max(
        task_count(segments.sparkSession), pending.count() // CORES_PER_BUCKET
    )
    bucketed = pending.withColumn(
        "bucket", F.expr(f"pmod(xxhash64(fingerprint), {num_buckets})")
    )
    return resolved.unionByName(
        bucketed.groupBy("bucket").applyInArrow(_find_repeated_spans, _SPAN_SCHEMA)
    )
