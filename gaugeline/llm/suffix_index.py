"""An incremental suffix index built from sparse suffix arrays (the logarithmic method of Bentley and Saxe, 1980).

Each batch of documents gets a suffix array. It is merge-scanned against every existing level for suffixes with a
long common prefix, and then becomes a level itself. Two levels with the same batch count are merged, so n batches
produce at most log2(n) + 1 levels and a suffix is rewritten at most log2(n) times.

The arrays are sparse. Each window of `min_length` bytes is represented by its minimizer: the suffix starting in it
whose first `depth` bytes (its head) have the smallest hash. The selection depends only on the window's content, so
identical windows always select suffixes with the same head, and no long match is missed. Adjacent windows usually
share a minimizer, which leaves about one suffix per (min_length - depth) / 2 bytes.

A level is a Parquet table, bucketed and sorted by head. Scans and merges are bucketed sort-merge joins, so a
level is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.filesystem import UniqueFolder, qualify
from gaugeline.llm.arrays import (
    to_binary_array,
    raw_bytes,
    run_offsets,
    run_starts,
    window_hashes,
)
from gaugeline.llm.tables import lean_writes, task_count
from gaugeline.llm.texts import chunk_slices
from gaugeline.operators.frames import empty_table, union_all
from gaugeline.sources.manifests import Manifests

WINDOWS_PER_STEP = 1 << 16

# Periodic text yields the same head in every period. Within a segment of this size, those suffixes share one entry.
PERIODIC_STRETCH = 1 << 12

_KEY = ["head", "salt"]
_SUFFIX_SCHEMA = (
    "head binary, salt int, doc_id bigint, start int, stop int, matched boolean"
)
_MATCH_SCHEMA = "head_hash bigint, doc_id bigint, start int, stop int"


def _select_suffixes(
    data: np.ndarray, min_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer may change, and the offset of the suffix selected at each."""
    windows = []
    suffixes = []
    num_candidates = min_length - depth + 1
    for offset in range(0, len(data) - min_length + 1, WINDOWS_PER_STEP):
        hashes = window_hashes(
            data[offset : offset + WINDOWS_PER_STEP + min_length - 1], depth, np.uint32
        )
        rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        change_points = np.flatnonzero(run_starts(rolling_min))
        windows.append(offset + change_points)
        suffixes.append(offset + (rolling_min[change_points] & 0x7FFFFFFF))
    return np.concatenate(windows), np.concatenate(suffixes)


def _build_chunk_suffix_array(
    chunk: pa.RecordBatch, min_length: int, depth: int
) -> pa.RecordBatch:
    """Build the suffix array for a chunk. Bytes `start` to `stop` cover the windows that each suffix represents."""
    data, offsets = raw_bytes(chunk["text"])
    change_points, minimizers = _select_suffixes(data, min_length, depth)
    window_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([change_points, offsets, window_limits]))
    doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    in_document = bounds[:-1] < window_limits[doc_indices]
    doc_indices = doc_indices[in_document]
    range_starts = bounds[:-1][in_document]
    range_stops = bounds[1:][in_document]
    suffix_starts = minimizers[
        np.searchsorted(change_points, range_starts, side="right") - 1
    ]
    heads = sliding_window_view(data, depth)[suffix_starts].view(f"S{depth}").ravel()

    entry_offsets = run_offsets(
        doc_indices, heads, (suffix_starts - offsets[doc_indices]) // PERIODIC_STRETCH
    )
    order = np.argsort(heads[entry_offsets[:-1]], kind="stable")
    first_indices = entry_offsets[:-1][order]
    last_indices = entry_offsets[1:][order] - 1
    heads = heads[first_indices]
    doc_indices = doc_indices[first_indices]

    # Only the first suffix per head needs matching across chunks. Salt the rest to avoid skew from frequent passages.
    is_first = run_starts(heads)
    columns = {
        "head": to_binary_array(heads, np.arange(len(heads) + 1)),
        "salt": np.where(is_first, 0, np.arange(len(heads))).astype(np.int32),
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": (range_starts[first_indices] - offsets[doc_indices]).astype(np.int32),
        "stop": (
            range_stops[last_indices] - offsets[doc_indices] + min_length - 1
        ).astype(np.int32),
        "matched": ~is_first
        | np.roll(~is_first, -1)
        | (suffix_starts[first_indices] != suffix_starts[last_indices]),
    }
    return pa.record_batch(columns)


def _build_suffix_arrays(
    min_length: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"], times=4):
            yield _build_chunk_suffix_array(batch[rows], min_length, depth)


@dataclass(frozen=True)
class IndexLevel:
    folder: str
    batches: int


class SuffixIndex:
    """A suffix index stored in `folder` and created by the first batch. Use it as a context manager.

    An existing index keeps the settings it was created with. A batch is committed when its manifest is
    published, so a failed batch can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 400,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = qualify(spark, folder)
        self._manifests = Manifests(spark, folder)
        self._written: dict[str, UniqueFolder] = {}
        self.batches = self._manifests.count()
        initial_state = {
            "min_length": min_length,
            "buckets": buckets or task_count(spark),
            "levels": [],
            "matches": [],
        }
        state = self._manifests.read(self.batches) if self.batches else initial_state
        self.min_length = state["min_length"]
        self._buckets = state["buckets"]
        self._matches = state["matches"]
        self.depth = min(64, (self.min_length + 1) // 2)
        self.levels = [IndexLevel(**level) for level in state["levels"]]

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *_) -> None:
        for level in self.levels:
            self._forget(level)

    def _new_folder(self, label: str) -> str:
        folder = UniqueFolder(self._spark, self._folder, label)
        self._written[folder.name] = folder
        return folder.name

    def _table(self, level: IndexLevel) -> str:
        """Register the level as a table and return its name. Spark only reads bucketing metadata from the catalog."""
        name = level.folder.replace("-", "_")
        key_columns = ", ".join(_KEY)
        location = f"{self._folder}/{level.folder}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {name} ({_SUFFIX_SCHEMA}, leads boolean) USING parquet
            CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self._buckets} BUCKETS LOCATION '{location}'"""
        )
        return name

    def _forget(self, level: IndexLevel) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {level.folder.replace('-', '_')}")

    def _write(self, suffixes: DataFrame, batches: int) -> IndexLevel:
        level = IndexLevel(self._new_folder("suffixes"), batches)
        suffixes.write.insertInto(self._table(level))
        return level

    def _leading(self, level: IndexLevel, name: str) -> DataFrame:
        """Return one suffix per head. Any others with that head are already recorded as matches."""
        suffixes = self._spark.table(self._table(level)).filter("leads")
        return suffixes.select(
            *_KEY, F.struct("doc_id", "start", "stop", "matched").alias(name)
        ).hint("merge")

    def _suffix_array(self, texts: DataFrame) -> IndexLevel:
        eligible = texts.select("doc_id", "text").filter(
            F.octet_length("text") >= self.min_length
        )
        suffixes = eligible.mapInArrow(
            partial(_build_suffix_arrays, self.min_length, self.depth), _SUFFIX_SCHEMA
        )
        key_window = Window.partitionBy(*_KEY).orderBy("doc_id", "start")
        is_first, is_last = (
            F.lag("doc_id", offset).over(key_window).isNull() for offset in (1, -1)
        )
        flags = {
            "matched": F.col("matched") | ~is_first | ~is_last,
            "leads": is_first & (F.col("salt") == 0),
        }
        return self._write(
            suffixes.repartition(self._buckets, *_KEY).withColumns(flags), batches=1
        )

    def merge_scan(self, new: IndexLevel, old: IndexLevel) -> DataFrame:
        """Return the previously unmatched suffixes from either level that have a match in the other."""
        joined = self._leading(new, "new").join(self._leading(old, "old"), _KEY)
        return joined.selectExpr("head", "inline(array(new, old))").filter(
            "NOT matched"
        )

    def _merge(self, new: IndexLevel, old: IndexLevel) -> IndexLevel:
        joined = self._leading(new, "new").join(self._leading(old, "old"), _KEY, "full")
        merged = joined.selectExpr(
            *_KEY,
            "coalesce(old, new) AS kept",
            "old IS NOT NULL AND new IS NOT NULL AS met",
        )
        columns = [
            "kept.doc_id",
            "kept.start",
            "kept.stop",
            "kept.matched OR met AS matched",
            "true AS leads",
        ]
        return self._write(
            merged.selectExpr(*_KEY, *columns), new.batches + old.batches
        )

    def add(self, texts: DataFrame) -> None:
        """Index a batch of `prepare_texts` output. Its ids must not appear in any earlier batch."""
        with lean_writes(self._spark):
            new_level = self._suffix_array(texts)
            intra_batch_matches = self._spark.table(self._table(new_level)).filter(
                "matched"
            )
            matches = union_all(
                [
                    intra_batch_matches,
                    *(self.merge_scan(new_level, level) for level in self.levels),
                ]
            )
            match_folders = [*self._matches, self._new_folder("matches")]
            matches = matches.selectExpr(
                "xxhash64(head) AS head_hash", "doc_id", "start", "stop"
            )
            matches.write.parquet(f"{self._folder}/{match_folders[-1]}")

            levels, replaced = list(self.levels), []
            while levels and levels[-1].batches == new_level.batches:
                replaced += [new_level, levels.pop()]
                new_level = self._merge(*replaced[-2:])
        levels.append(new_level)

        state = {
            "min_length": self.min_length,
            "buckets": self._buckets,
            "matches": match_folders,
        }
        manifest = state | {"levels": [asdict(level) for level in levels]}
        self._manifests.publish(
            self.batches + 1, manifest, self._written[match_folders[-1]]
        )
        self.batches, self.levels, self._matches = (
            self.batches + 1,
            levels,
            match_folders,
        )
        for level in replaced:
            self._forget(level)
            if level.folder in self._written:
                self._written.pop(level.folder).discard()

    def matches(self) -> DataFrame:
        """Return (head_hash, doc_id, start, stop) for every suffix that shares its head with another.

        Each duplicated window in the indexed documents lies in exactly one of these segments, and all its
        occurrences have the same `head_hash`.
        """
        if not self._matches:
            return empty_table(self._spark, _MATCH_SCHEMA)
        paths = [f"{self._folder}/{name}" for name in self._matches]
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(*paths).distinct()
