"""Find and remove long repeated passages with byte-level precision.

A byte is repeated if it lies in a window of `min_length` bytes that also occurs elsewhere in the corpus, in the same
document or another. All occurrences count, including the first. The suffix index narrows the corpus down to candidate
segments that share a long match, and this module compares the windows of those segments.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.filesystem import UniqueFolder
from gaugeline.llm.arrays import (
    slice_by_size,
    pack_blocks,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    raw_bytes,
    run_offsets,
    run_starts,
    seeded_hash,
    unpack_blocks,
    window_hashes,
)
from gaugeline.llm.suffix_index import SuffixIndex
from gaugeline.llm.tables import (
    compute_id_bounds,
    prepare_texts,
    deduplicate_by_id,
    with_shuffle_hash_hint,
    materialise_table,
    task_count,
)
from gaugeline.llm.texts import chunk_slices
from gaugeline.llm.word_runs import find_repeated_word_runs, find_word_run_matches
from gaugeline.operators.joins import lookup_join
from gaugeline.workspace import shared_root

# Target size of a comparison bucket. Segments with the same head share a bucket unless they exceed a quarter of this.
BYTES_PER_BUCKET = 1 << 20

WINDOWS_PER_COMPARISON = 1 << 12

_SPAN_SCHEMA = "doc_id bigint, start int, stop int"


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = raw_bytes(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
        doc_offsets = offsets[batch["stretches"].value_parent_indices().to_numpy()]
        starts, stops = (
            doc_offsets + segments[column].to_numpy() for column in ("start", "stop")
        )
        for rows in slice_by_size(stops - starts, 4 * BYTES_PER_BUCKET):
            content = [
                data[start:stop].tobytes()
                for start, stop in zip(starts[rows].tolist(), stops[rows].tolist())
            ]
            yield segments[rows].drop_columns("stop").append_column(
                "content", pa.array(content, pa.binary())
            )


def _find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each window has a duplicate, and whether it is the first occurrence of its bytes."""
    windows = sliding_window_view(data, length)
    hashes = window_hashes(data, length, np.uint64)[starts]
    order = np.argsort(hashes, kind="stable")
    is_run_start = run_starts(hashes[order])
    ties = np.flatnonzero(~is_run_start)
    chunks = (
        ties[offset : offset + WINDOWS_PER_COMPARISON]
        for offset in range(0, len(ties), WINDOWS_PER_COMPARISON)
    )
    if not all(
        np.array_equal(windows[starts[order[chunk]]], windows[starts[order[chunk - 1]]])
        for chunk in chunks
    ):
        # Hash collision: fall back to sorting by the raw bytes.
        contents = windows[starts].view(f"S{length}").ravel()
        order = np.argsort(contents, kind="stable")
        is_run_start = run_starts(contents[order])
    is_repeated, is_first = np.zeros((2, len(starts)), bool)
    is_repeated[order], is_first[order] = (
        ~is_run_start | np.roll(~is_run_start, -1),
        is_run_start,
    )
    return is_repeated, is_first


def _compare_bucket(length: int, bucket: pa.Table) -> pa.Table:
    """Return the repeated spans in a bucket, plus the `content` that still needs a cross-bucket comparison.

    `content` is only emitted for heads that were split across buckets, and holds each of their distinct windows once.
    """
    contents = bucket["content"].combine_chunks().dictionary_encode()
    row_codes = contents.indices.to_numpy()
    data, offsets = raw_bytes(contents.dictionary)
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    window_codes = offsets_to_row_indices(lengths_to_offsets(window_counts))
    repeated_mask, first_mask = _find_duplicate_windows(data, starts, length)
    _, first_rows, occurrences = np.unique(
        row_codes, return_index=True, return_counts=True
    )

    def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the content code, start offset and stop offset of each run of consecutive selected windows."""
        positions = starts[mask]
        codes = window_codes[mask]
        bounds = run_offsets(codes, positions - np.arange(len(positions)))
        return (
            codes[bounds[:-1]],
            positions[bounds[:-1]],
            positions[bounds[1:] - 1] + length,
        )

    def build_span_table(
        rows: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
        is_repeated: bool,
        content: pa.Array,
    ):
        shift = bucket["start"].to_numpy()[rows] - offsets[row_codes[rows]]
        span_columns = {
            "start": (shift + begin).astype(np.int32),
            "stop": (shift + end).astype(np.int32),
        }
        result_columns = {
            "is_repeated": pa.repeat(is_repeated, len(rows)),
            "content": content,
        }
        return pa.table(
            {"doc_id": bucket["doc_id"].take(rows)} | span_columns | result_columns
        )

    repeated_mask |= occurrences[window_codes] > 1
    run_codes, begin, end = find_runs(repeated_mask)
    run_counts = np.bincount(run_codes, minlength=len(window_counts))
    run_indices = concat_ranges(
        lengths_to_offsets(run_counts)[row_codes], run_counts[row_codes]
    )
    rows = offsets_to_row_indices(lengths_to_offsets(run_counts[row_codes]))
    span_tables = [
        build_span_table(
            rows,
            begin[run_indices],
            end[run_indices],
            True,
            pa.nulls(len(rows), pa.binary()),
        )
    ]

    pending_mask = first_mask & bucket["is_split"].to_numpy()[first_rows][window_codes]
    for is_repeated in (True, False):
        run_codes, begin, end = find_runs(pending_mask & (repeated_mask == is_repeated))
        pending = pa.array(
            [data[start:stop].tobytes() for start, stop in zip(begin, end)], pa.binary()
        )
        span_tables.append(
            build_span_table(first_rows[run_codes], begin, end, is_repeated, pending)
        )
    return pa.concat_tables(span_tables)


def _assign_buckets(matches: DataFrame) -> DataFrame:
    """Assign each segment to a bucket, salting skewed heads in proportion to the total size of their segments."""
    total_bytes = matches.selectExpr("sum(stop - start)").first()[0] or 0
    buckets = max(4 * task_count(matches.sparkSession), total_bytes // BYTES_PER_BUCKET)
    parts_expr = F.expr(f"ceil(4 * sum(stop - start) / {BYTES_PER_BUCKET}) AS parts")
    skewed_heads = materialise_table(
        matches.groupBy("head_hash").agg(parts_expr).filter("parts > 1")
    )
    bucket_expr = f"pmod(xxhash64(head_hash, pmod(xxhash64(doc_id, start), parts)), {buckets}) AS bucket"
    return lookup_join(matches, skewed_heads, ["head_hash"], "left").selectExpr(
        bucket_expr, "parts IS NOT NULL AS is_split", "doc_id", "start", "stop"
    )


def _with_content(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the matched segments with their bucket and byte content."""
    segments = _assign_buckets(materialise_table(matches))
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("stretches")
    )
    return texts.join(with_shuffle_hash_hint(segments_by_doc), "doc_id").mapInArrow(
        _extract_segments,
        "bucket bigint, is_split boolean, doc_id bigint, start int, content binary",
    )


def _fingerprint_windows(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in chunk_slices(batch["content"])):
            data, offsets = raw_bytes(chunk["content"])
            window_counts = np.diff(offsets) - length + 1
            starts, row_indices = concat_ranges(
                offsets[:-1], window_counts
            ), offsets_to_row_indices(lengths_to_offsets(window_counts))
            low, high = (
                window_hashes(seeded_hash(data, seed), length, np.uint64)[starts]
                for seed in (0, 1)
            )
            yield pack_blocks(
                (low >> 32) % np.uint64(buckets),
                low=low.view(np.int64),
                high=high.view(np.int64),
                doc_ids=chunk["doc_id"].to_numpy()[row_indices],
                starts=(
                    chunk["start"].to_numpy()[row_indices]
                    + starts
                    - offsets[row_indices]
                ).astype(np.int32),
                known=chunk["is_repeated"].to_numpy(zero_copy_only=False)[row_indices],
            )


def _find_cross_bucket_repeats(pending: DataFrame, length: int) -> DataFrame:
    """Find windows of split heads that are only duplicated in other buckets, matching on a 128-bit fingerprint."""

    def find_new_repeats(blocks: pa.Table) -> pa.Table:
        low, high, doc_ids, starts, is_known_repeat = unpack_blocks(blocks)
        order = np.lexsort((high, low))
        is_run_start = run_starts(low[order], high[order])
        indices = order[
            (~is_run_start | np.roll(~is_run_start, -1)) & ~is_known_repeat[order]
        ]
        return pa.table(
            {
                "doc_id": doc_ids[indices],
                "start": starts[indices],
                "stop": starts[indices] + length,
            }
        )

    total_bytes = pending.selectExpr("sum(stop - start)").first()[0] or 0
    buckets = max(task_count(pending.sparkSession), total_bytes // BYTES_PER_BUCKET)
    schema = """destination int, low array<bigint>, high array<bigint>,
                doc_ids array<bigint>, starts array<int>, known array<boolean>"""
    blocks = pending.mapInArrow(partial(_fingerprint_windows, length, buckets), schema)
    return blocks.groupBy("destination").applyInArrow(find_new_repeats, _SPAN_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            F.coalesce(F.col("start") > previous_max_stop, F.lit(True)).cast("int"),
        )
        .withColumn("span_no", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(start, stop))) AS spans"))
    )


def find_indexed_repeats(index: SuffixIndex, texts: DataFrame) -> DataFrame:
    """Return (doc_id, spans) for documents with repeats, given the `prepare_texts` output of all indexed batches.

    `spans` are the maximal runs of repeated bytes in ascending order, each a half-open range [`start`, `stop`).
    """
    segments = _with_content(index.matches(), texts)
    length = index.min_length

    def compare(bucket: pa.Table) -> pa.Table:
        return _compare_bucket(length, bucket)

    schema = f"{_SPAN_SCHEMA}, is_repeated boolean, content binary"
    compared = materialise_table(
        segments.groupBy("bucket").applyInArrow(compare, schema)
    )
    confirmed_spans = compared.filter("content IS NULL").select(
        "doc_id", "start", "stop"
    )
    spans = confirmed_spans.unionByName(
        _find_cross_bucket_repeats(compared.filter("content IS NOT NULL"), length)
    )
    return with_shuffle_hash_hint(materialise_table(_merge_overlapping_spans(spans)))


def find_repeats(docs: DataFrame, min_length: int = 400, batches: int = 4) -> DataFrame:
    """Run `find_indexed_repeats` on a whole table, loading it into a temporary index in `batches` id ranges.

    Texts are compared as UTF-8 bytes, and a match never crosses a document boundary. Null texts and those shorter than
    `min_length` bytes have no repeats. Rows with a null id are dropped, and the rest are deduplicated by id (see
    `deduplicate_by_id`).
    """
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    folder = UniqueFolder(spark, f"{shared_root(spark)}/gaugeline", "suffix-index")
    try:
        with SuffixIndex(spark, folder.path, min_length) as index:
            for lower_bound, upper_bound in pairwise(
                [None, *compute_id_bounds(texts, batches), None]
            ):
                remaining = (
                    texts
                    if lower_bound is None
                    else texts.filter(F.col("doc_id") > lower_bound)
                )
                index.add(
                    remaining
                    if upper_bound is None
                    else remaining.filter(F.col("doc_id") <= upper_bound)
                )
            return find_indexed_repeats(index, texts)
    finally:
        folder.discard()


def with_word_runs(
    repeats: DataFrame, texts: DataFrame, min_words: int, min_length: int = 400
) -> DataFrame:
    """Add repeated passages of at least `min_words` words, regardless of byte length, to the spans of `repeats`.

    `repeats` is the `find_repeats` result for `min_length`, and `texts` is the `prepare_texts` output for the same
    documents.
    """
    segments = _with_content(find_word_run_matches(texts, min_words, min_length), texts)
    word_spans = find_repeated_word_runs(segments, min_words, min_length)
    return with_shuffle_hash_hint(
        materialise_table(
            _merge_overlapping_spans(
                repeats.selectExpr("doc_id", "inline(spans)").unionByName(word_spans)
            )
        )
    )


def _remove_spans(
    spans: Column | str, text: Column | str, concat, return_type: str
) -> Column:
    def remove(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = []
        for data, doc_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            bounds = [
                0,
                *(
                    bound
                    for span in doc_spans or []
                    for bound in (span["start"], span["stop"])
                ),
                None,
            ]
            cleaned.append(
                None
                if data is None
                else concat(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        return pa.array(cleaned, return_type)

    return F.arrow_udf(remove, return_type)(F.to_binary(text, F.lit("utf-8")), spans)


def remove_spans_as_bytes(text: Column | str, spans: Column | str) -> Column:
    """Remove `spans` from `text` and return bytes. Null spans remove nothing, and a null text stays null."""
    return _remove_spans(spans, text, b"".join, "binary")


def remove_spans_as_text(text: Column | str, spans: Column | str) -> Column:
    """Like `remove_spans_as_bytes`, but return a string. Partially removed multi-byte characters are dropped."""
    decode = partial(str, encoding="utf-8", errors="ignore")
    return _remove_spans(
        spans, text, lambda parts: "".join(map(decode, parts)), "string"
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    length_column: str = "n_chars",
    min_words: int | None = None,
) -> DataFrame:
    """Apply `deduplicate_by_id` and remove repeated passages from `text`, preserving all columns.

    Documents that consist entirely of repeats are dropped. If the table has a `length_column`, it is updated to the
    new character count for modified documents. If `min_words` is set, repeated passages of at least that many words
    are also removed, regardless of byte length.
    """
    repeats = find_repeats(docs, min_length, batches)
    if min_words is not None:
        repeats = with_word_runs(repeats, prepare_texts(docs), min_words, min_length)
    deduplicated = deduplicate_by_id(docs).selectExpr("doc_id", "struct(*) AS whole")
    with_spans = deduplicated.join(repeats, "doc_id", "left")
    remaining = with_spans.filter(
        "spans IS NULL OR spans[0].stop - spans[0].start < octet_length(whole.text)"
    )
    cleaned = remaining.select(
        "whole", "spans", remove_spans_as_text("whole.text", "spans").alias("text")
    )
    updated = F.col("whole").withField("text", F.col("text"))
    if length_column in docs.columns:
        updated = updated.withField(
            length_column, F.length("text").cast(docs.schema[length_column].dataType)
        )
    return cleaned.select(
        F.when(F.isnull("spans"), F.col("whole")).otherwise(updated).alias("whole")
    ).select("whole.*")
