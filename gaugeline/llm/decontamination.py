"""Detect benchmark contamination in documents by approximate matching with q-gram filtering and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with k edits leaves at least m - q + 1 - kq of its q-grams
intact, and these lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands
(Rasmussen, Stoye and Myers, 2006). Within each band that meets this bound, the filter is reapplied with shorter q-grams
to the passages at every item offset, and only those that pass are aligned. The filter has no false negatives.

Both sides are normalised by lowercasing and collapsing each run of non-alphanumeric characters to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from gaugeline.llm.tables import with_shuffle_hash_hint, materialise_table
from gaugeline.llm.texts import (
    SPACE,
    chunk_slices,
    code_points,
    sanitise_text,
    translate,
)
from gaugeline.operators.frames import union_all

# Approximate size of each benchmark block sent to the tasks. Each block requires one scan of the documents.
BYTES_PER_BLOCK = 2 << 20

HITS_PER_STEP = 1 << 19
OFFSETS_PER_STEP = 1 << 15
ALIGNMENTS_PER_STEP = 1 << 12

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, start bigint, stop bigint, edits bigint, coverage double"
_LEAK_COLUMNS = ["doc_id", "item_id", "start", "stop", "edits", "coverage"]


@dataclass(frozen=True)
class MatchRules:
    """Matching thresholds. A document leaks an item if any passage matches with at most `edit_percent` percent edits.

    A passage is any substring of the item with at least `passage_chars` characters, or the entire item if it is
    shorter. Items with fewer than `min_chars` characters are skipped because they would match ordinary text
    by chance.
    """

    edit_percent: int = 10
    passage_chars: int = 80
    min_chars: int = 24
    q: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.edit_percent < 50
            or min(self.passage_chars, self.min_chars, self.q) < 1
        ):
            raise ValueError(
                "Lengths must be positive, and the edit budget under half."
            )


class _NormalisedTexts(NamedTuple):
    """Concatenated normalised texts, with zero padding before, between and after them."""

    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    source_position: np.ndarray


def _alphanumeric_or_space(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else SPACE


def _normalise_texts(texts: pa.Array, gap: int) -> _NormalisedTexts:
    points, offsets = code_points(texts)
    points = translate(points, _alphanumeric_or_space)
    keep_mask = points != SPACE
    keep_mask[1:] |= points[:-1] != SPACE
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    keep_mask[text_starts] = points[text_starts] != SPACE
    keep_idx = np.flatnonzero(keep_mask)
    new_offsets = np.searchsorted(keep_idx, offsets)
    source_position = (keep_idx - np.repeat(offsets[:-1], np.diff(new_offsets))).astype(
        np.int32
    )
    pad_idx = np.repeat(new_offsets, gap)
    shift = gap * np.arange(1, len(new_offsets))
    points = np.insert(points[keep_idx], pad_idx, 0)
    source_position = np.insert(source_position, pad_idx, 0)
    return _NormalisedTexts(
        points, new_offsets[:-1] + shift, new_offsets[1:] + shift, source_position
    )


def _find_true_runs(mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions in each row where `length` consecutive true values start."""
    return reduce(
        np.logical_and,
        (mask[:, i : mask.shape[1] - length + 1 + i] for i in range(length)),
    )


class _QGramFilter:
    """Hash index of the q-grams in benchmark item sections. Hash collisions can only increase hit counts."""

    def __init__(
        self,
        items: np.ndarray,
        sections: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        q: int,
    ):
        gram_counts = lengths - q + 1
        self._q, self._reach = q, 2 * int(lengths.max())
        self._shift = 32 - min(24, int(gram_counts.sum()).bit_length() + 4)
        slots = (
            window_hashes(items, q, np.uint32)[concat_ranges(starts, gram_counts)]
            >> self._shift
        )
        order = np.argsort(slots)
        self._offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << 32 - self._shift)
        ).astype(np.int32)
        self._is_used = np.diff(self._offsets) > 0
        self._section = np.repeat(sections, gram_counts)[order].astype(np.int32)
        self._place = concat_ranges(np.zeros_like(gram_counts), gram_counts)[
            order
        ].astype(np.int32)

    def bands(
        self, points: np.ndarray, width: int, min_hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section and first diagonal of each band that meets its section's `min_hits` threshold.

        Diagonals are grouped into bins of size `width`, and each pair of adjacent bins forms a band.
        """
        slots = window_hashes(points, self._q, np.uint32) >> self._shift
        positions = np.flatnonzero(self._is_used[slots])
        slot_starts = self._offsets[slots[positions]]
        slot_sizes = self._offsets[slots[positions] + 1] - slot_starts
        for chunk in slice_by_size(slot_sizes, HITS_PER_STEP):
            chunk = slice(chunk.start, chunk.stop + self._reach)
            entries = concat_ranges(slot_starts[chunk], slot_sizes[chunk])
            diagonals = (
                np.repeat(positions[chunk], slot_sizes[chunk])
                - self._place[entries]
                + self._reach
            )
            sections = self._section[entries].astype(np.int64)
            bins, hits = np.unique(
                sections << 32 | diagonals // width, return_counts=True
            )
            hits[:-1] += np.where(np.diff(bins) == 1, hits[1:], 0)
            bins = bins[hits >= min_hits[bins >> 32]]
            yield bins >> 32, (bins & 0xFFFFFFFF) * width - self._reach


class _PassageSearcher:
    """Search index for the passages in one block of benchmark items.

    Only a few passage lengths need checking. If a passage of twice the minimum length matches, so does one of its
    halves, and if any passage matches, so does its shortest prefix with the same edit budget. For the band search,
    items are split into sections that overlap enough for every passage to fit within one section.
    """

    def __init__(self, items: pa.Array, rules: MatchRules):
        normalised = _normalise_texts(items, gap=1)
        self._items = normalised.points
        self._rules = rules
        self._stride = 4 * rules.passage_chars
        self._item_lengths = (
            normalised.stops
            - normalised.starts
            - (normalised.points[normalised.stops - 1] == SPACE)
        )
        candidate_lengths = np.arange(rules.passage_chars, 2 * rules.passage_chars)
        self._tried = candidate_lengths[
            np.unique(self._budget(candidate_lengths), return_index=True)[1], None
        ]

        counts = (
            np.maximum(self._item_lengths - rules.passage_chars, 0) // self._stride + 1
        )
        counts[self._item_lengths < rules.min_chars] = 0
        self._item, offsets = offsets_to_row_indices(
            lengths_to_offsets(counts)
        ), self._stride * concat_ranges(np.zeros_like(counts), counts)
        self._starts = normalised.starts[self._item] + offsets
        self._lengths = np.minimum(
            self._item_lengths[self._item] - offsets,
            self._stride + self._tried.max() - 1,
        )
        lengths = np.minimum(self._tried, self._lengths)
        self._max_edits = int(self._budget(lengths).max(initial=0))

        # Use a smaller q for short passages so that at least one q-gram stays intact within the edit budget.
        q = np.minimum(rules.q, (lengths // (self._budget(lengths) + 1)).min(axis=0))
        self._needed = self._intact(lengths, q).min(axis=0)
        self._filters = {}
        for length in np.unique(q).tolist():
            idx = np.flatnonzero(q == length)
            self._filters[length] = _QGramFilter(
                self._items, idx, self._starts[idx], self._lengths[idx], length
            )

    def _budget(self, lengths: np.ndarray | int) -> np.ndarray | int:
        return lengths * self._rules.edit_percent // 100

    def _intact(self, lengths: np.ndarray, q: np.ndarray | int) -> np.ndarray:
        return lengths - q + 1 - self._budget(lengths) * q

    def _along_bands(
        self, points: np.ndarray, sections: np.ndarray, diagonals: np.ndarray, q: int
    ) -> np.ndarray:
        """Return (item, position, length, start, stop, edits) for each section offset that matches within its band.

        A match can use its edit budget to extend past the copied text, so `position` and `length` cover only the
        span from the first intact q-gram to the last. Exact matches skip alignment.
        """
        # Pad each section by the band width so that a single text window covers all of its diagonals.
        width = 3 * self._max_edits
        sizes = self._lengths[sections] + width
        band = offsets_to_row_indices(lengths_to_offsets(sizes))
        offset = concat_ranges(np.zeros_like(sizes), sizes)
        section = sections[band]
        band_start = diagonals[band] + offset - self._max_edits
        item_pos = self._starts[section] + offset
        remaining = self._lengths[section] - offset
        text_windows = np.pad(points.take(band_start, mode="clip"), (0, width))
        is_equal = np.empty((width + 1, len(band)), bool)
        np.equal(
            sliding_window_view(text_windows, len(band)),
            self._items.take(item_pos, mode="clip"),
            out=is_equal,
        )
        half_q = (q + 1) // 2
        hits = lengths_to_offsets(_find_true_runs(is_equal, half_q).any(axis=0))

        min_len = np.minimum(self._rules.passage_chars, self._lengths[section])
        idx = np.flatnonzero((offset < self._stride) & (remaining >= min_len))
        lengths = np.minimum(self._tried, remaining[idx])
        max_len = (
            lengths
            * (
                hits[idx + lengths - half_q + 1] - hits[idx]
                >= self._intact(lengths, half_q)
            )
        ).max(axis=0)
        idx = idx[max_len > 0]
        max_len = max_len[max_len > 0]
        if not len(idx):
            return np.zeros((0, 6), np.int64)

        active = np.flatnonzero(np.isin(band, band[idx]))
        section = section[active]
        item_pos = item_pos[active]
        band_start = band_start[active]
        min_len = min_len[active]
        is_equal = is_equal.take(active, axis=1)
        idx = np.searchsorted(active, idx)
        equal_cumsum = np.pad(is_equal, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
        exact_mask = (
            equal_cumsum[:, idx + min_len[idx]] - equal_cumsum[:, idx] == min_len[idx]
        )
        start = band_start[idx] + exact_mask.argmax(axis=0)
        is_exact = exact_mask.any(axis=0)
        matches = [
            np.column_stack(
                [idx, min_len[idx], start, start + min_len[idx], np.zeros_like(idx)]
            )[is_exact]
        ]
        pending = np.column_stack(
            [idx, item_pos[idx], min_len[idx], max_len, band_start[idx]]
        )[~is_exact]
        for batch_start in range(0, len(pending), ALIGNMENTS_PER_STEP):
            matches += self._align(
                points, pending[batch_start : batch_start + ALIGNMENTS_PER_STEP]
            )

        idx, length, *alignment = np.concatenate(matches).T
        intact_starts = np.flatnonzero(_find_true_runs(is_equal, q).any(axis=0))
        span_start = intact_starts[np.searchsorted(intact_starts, idx)]
        span_stop = (
            intact_starts[
                np.searchsorted(intact_starts, idx + length - q, side="right") - 1
            ]
            + q
        )
        return np.column_stack(
            [
                self._item[section[idx]],
                item_pos[span_start],
                span_stop - span_start,
                *alignment,
            ]
        )

    def _align(self, points: np.ndarray, pending: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (key, length, start, stop, edits) rows for the shortest passage that aligns at each pending position.

        All bands advance by one passage character per iteration. Each cell packs the edit count into the high bits
        and the path's starting diagonal into the low bits, so a single minimum tracks both.
        """
        diagonals = np.arange(3 * self._max_edits + 1, dtype=np.int32)[:, None]
        edit_cost = 1 << len(diagonals).bit_length()
        cells = np.repeat(diagonals, len(pending), axis=1)
        length = 0
        while len(pending):
            key, item_pos, min_len, max_len, band_start = pending.T
            is_mismatch = (
                points.take(band_start + length + diagonals, mode="clip")
                != self._items[item_pos + length]
            )
            updated = cells + is_mismatch * np.int32(edit_cost)
            np.minimum(updated[:-1], cells[1:] + edit_cost, out=updated[:-1])
            cells = (
                np.minimum.accumulate(updated - diagonals * edit_cost)
                + diagonals * edit_cost
            )
            length = length + 1
            edits, start_diag = np.divmod(cells.min(axis=0), edit_cost)
            is_match = (length >= min_len) & (edits <= self._budget(length))
            if is_match.any():
                stops = band_start + length + cells.argmin(axis=0)
                yield np.column_stack(
                    [
                        key,
                        np.full_like(key, length),
                        band_start + start_diag,
                        stops,
                        edits,
                    ]
                )[is_match]
            is_active = (
                ~is_match & (length < max_len) & (edits <= self._budget(max_len))
            )
            pending = pending[is_active]
            cells = cells[:, is_active]

    def _matches(self, points: np.ndarray) -> np.ndarray:
        matches = [np.zeros((0, 6), np.int64)]
        for q, qgram_filter in self._filters.items():
            for sections, diagonals in qgram_filter.bands(
                points, self._max_edits + 1, self._needed
            ):
                for chunk in slice_by_size(self._lengths[sections], OFFSETS_PER_STEP):
                    matches.append(
                        self._along_bands(points, sections[chunk], diagonals[chunk], q)
                    )
        return np.concatenate(matches)

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Merge overlapping matches per text and item, and yield (text, item, start, stop, edits, coverage)."""
        # Crossing a gap this wide exceeds the edit budget, so no alignment can span two texts.
        normalised = _normalise_texts(texts, gap=self._max_edits + 1)
        item, item_pos, length, start, stop, edits = self._matches(normalised.points).T
        text = np.searchsorted(normalised.starts, (start + stop) // 2, side="right") - 1
        start = normalised.source_position[np.maximum(start, normalised.starts[text])]
        stop = (
            normalised.source_position[np.minimum(stop, normalised.stops[text]) - 1] + 1
        )
        order = np.lexsort((start, item, text))
        for group_start, group_stop in pairwise(run_offsets(text[order], item[order])):
            group = order[group_start:group_stop]
            split_idx = 1 + np.flatnonzero(
                start[group[1:]] > np.maximum.accumulate(stop[group])[:-1]
            )
            for rows in np.split(group, split_idx):
                item_starts = np.sort(item_pos[rows])
                item_ends = np.sort(item_pos[rows] + length[rows])
                first = rows[0]
                covered_chars = (
                    item_ends[-1]
                    - item_starts[0]
                    - np.maximum(item_starts[1:] - item_ends[:-1], 0).sum()
                )
                coverage = covered_chars / self._item_lengths[item[first]]
                yield text[first], item[first], int(start[first]), int(
                    stop[rows].max()
                ), edits[rows].min(), coverage


def _find_leaks_in_batches(
    items: pa.Table, rules: MatchRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    searcher = _PassageSearcher(items["text"].combine_chunks(), rules)
    item_ids = items["item_id"].combine_chunks()
    for batch in batches:
        for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
            if leaks := list(searcher.leaks(chunk["text"])):
                doc_idx, item_idx, *metrics = map(list, zip(*leaks))
                yield pa.record_batch(
                    [chunk["doc_id"].take(doc_idx), item_ids.take(item_idx), *metrics],
                    _LEAK_COLUMNS,
                )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document span that matches an item in `benchmark` (item_id, text).

    The span is the character range [`start`, `stop`). `edits` is the edit count of its best-matching passage, and
    `coverage` is the fraction of the item covered by its passages. Full documents are searched without a shuffle.
    Null and empty texts on either side never match, and duplicate document rows produce duplicate matches.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    ).distinct()
    num_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_BLOCK
    )
    leak_dfs = []
    for block in range(num_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).toArrow()
        leak_dfs.append(
            materialise_table(
                texts.mapInArrow(
                    partial(_find_leaks_in_batches, block_items, rules), _LEAK_SCHEMA
                )
            )
        )
    return union_all(leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows whose `doc_id` has a benchmark leak, preserving all columns. Null ids are treated as equal."""
    leaked_ids = materialise_table(
        find_leaks(docs, benchmark, rules).select("doc_id").distinct()
    )
    return docs.join(
        with_shuffle_hash_hint(leaked_ids),
        docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]),
        "left_anti",
    )
