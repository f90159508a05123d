"""Token ids stored in raw binary shards, with a minimal perfect hash index from document id to location.

A store is a folder of headerless little-endian files:

- `ids-*.bin`: the shards. Read in manifest order, they hold the token ids of all documents by ascending `doc_id`.
- `index-*.bin`: the index partitions. Each holds its perfect hash pilots followed by one `ENTRY_DTYPE` record per key.
  A key's partition is the CRC-32 of its decimal string, modulo the number of partitions.
- `manifest.json`: the token id dtype, and the name and size of every file. It is written last.

A lookup reads one pilot, one entry and the token ids, regardless of store size. Each task attempt writes to a unique
file name, and the manifest lists only files from successful attempts, so executor loss cannot corrupt the store.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import filesystem
from gaugeline.llm import perfect_hash
from gaugeline.llm.arrays import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    raw_bytes,
    run_offsets,
    seeded_hash,
)
from gaugeline.llm.tables import (
    compute_id_bounds,
    prepare_texts,
    materialise_table,
    task_count,
)
from gaugeline.llm.texts import chunk_slices, sanitise_text
from gaugeline.sources.folders import open_folder

KEYS_PER_INDEX_PART = 1 << 20
IDS_PER_READ = 1 << 20

# The fingerprint is a bijective hash of the full key, so lookups have no false positives.
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)
_FINGERPRINT_SEED = -3

_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, length int"


def _index_partition_column(num_partitions: int):
    return F.expr(f"int(crc32(string(doc_id)) % {num_partitions})").alias("part")


def _encode_payloads(
    encode, end_id: int, id_type: str, bounds: list[int], batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in chunk_slices(batch["text"], times=2)):
            ids = encode(chunk["text"])
            offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
            terminated_ids = np.insert(
                ids.flatten().cast(pa.from_numpy_dtype(id_type)).to_numpy(),
                offsets[1:],
                end_id,
            )
            shard = np.searchsorted(
                np.array(bounds, np.int64), chunk["doc_id"].to_numpy()
            ).astype(np.int32)
            payload = to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shard": shard, "payload": payload}
            )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    chunks = (
        batch[a:b]
        for batch in batches
        for a, b in pairwise(run_offsets(batch["shard"].to_numpy()).tolist())
    )
    return groupby(chunks, lambda chunk: chunk["shard"][0].as_py())


def _write_shards(
    uri: str, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = open_folder(uri)
    for shard, chunks in _group_by_shard(batches):
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{path}/{name}") as file:
            for chunk in chunks:
                data, offsets = raw_bytes(chunk["payload"])
                offsets = (file.tell() + offsets) // id_bytes
                file.write(data)
                locations = {
                    "offset": offsets[:-1],
                    "length": np.diff(offsets).astype(np.int32),
                }
                keys = {"doc_id": chunk["doc_id"], "shard": chunk["shard"]}
                yield pa.record_batch(
                    keys | locations | {"file": pa.repeat(name, len(chunk))}
                )


def _write_index(locations: DataFrame, uri: str, num_partitions: int) -> list[dict]:
    def write_partition(part: pa.Table) -> pa.Table:
        keys = part["doc_id"].to_numpy()
        partition_id = part["part"][0].as_py()
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
        )
        entries = np.zeros(len(keys), ENTRY_DTYPE)
        entries["fingerprint"][slots] = seeded_hash(keys, _FINGERPRINT_SEED)
        for field in ("shard", "offset", "length"):
            entries[field][slots] = part[field].to_numpy()
        fs, path = open_folder(uri)
        name = f"index-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{path}/{name}") as file:
            file.write(pilots.tobytes() + entries.tobytes())
        return pa.table({"part": [partition_id], "file": [name], "size": [len(keys)]})

    grouped = (
        locations.drop("file")
        .select("*", _index_partition_column(num_partitions))
        .groupBy("part")
    )
    return _build_manifest_entries(
        grouped.applyInArrow(write_partition, "part bigint, file string, size bigint"),
        num_partitions,
    )


def _build_manifest_entries(files: DataFrame, num_partitions: int) -> list[dict]:
    """Build manifest entries from (partition id, file, size) rows. Missing partitions get no file and size 0."""
    entries = {
        partition_id: {"file": file, "size": size}
        for partition_id, file, size in files.collect()
    }
    return [
        entries.get(partition_id, {"file": None, "size": 0})
        for partition_id in range(num_partitions)
    ]


def write_token_store(
    docs: DataFrame,
    folder: str,
    encode: Callable[[pa.Array], pa.ListArray],
    vocabulary_size: int,
    end_id: int,
    text_bytes_per_shard: int = 256 << 20,
) -> "TokenStore":
    """Encode every document, append `end_id` to it, and write the token ids and their index to a new folder.

    `encode` comes from `build_library_encoder` or `BpeCodec.encoder`. A token id takes two bytes if the vocabulary
    fits, otherwise four. A null text is stored as just `end_id`. Rows with a null `doc_id` are dropped, and the rest
    are deduplicated by `doc_id` (see `deduplicate_by_id`). Empty input produces a valid, empty store.
    """
    if not 0 <= end_id < vocabulary_size:
        raise ValueError("The end id must be in the vocabulary.")
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    filesystem.make_new_folder(spark, folder)
    uri = filesystem.to_uri(spark, folder)
    id_type = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
    num_docs, text_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    bounds = compute_id_bounds(
        texts, max(task_count(spark), text_bytes // text_bytes_per_shard)
    )
    num_shards = len(bounds) + 1

    locations = materialise_table(
        texts.withColumn("text", sanitise_text("text"))
        .mapInArrow(
            partial(_encode_payloads, encode, end_id, id_type, bounds),
            "doc_id bigint, shard int, payload binary",
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(
            partial(_write_shards, uri, np.dtype(id_type).itemsize),
            f"{_LOCATION_SCHEMA}, file string",
        )
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": _build_manifest_entries(
            locations.groupBy("shard", "file").agg(F.sum("length")), num_shards
        ),
        "index": _write_index(
            locations, uri, max(task_count(spark), num_docs // KEYS_PER_INDEX_PART)
        ),
    }
    staging_folder = filesystem.UniqueFolder(spark, folder, "draft")
    staging_folder.publish_text(json.dumps(manifest), f"{folder}/manifest.json")
    staging_folder.discard()
    return TokenStore(uri)


class TokenStore:
    """Reader for a token store at a URI or absolute path. `get` does not require a Spark session."""

    def __init__(self, uri: str):
        self._uri = uri
        with self._open("manifest.json") as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self.shards = manifest["shards"]
        self.index = manifest["index"]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TokenStore":
        return cls(filesystem.to_uri(spark, folder))

    def __len__(self) -> int:
        return sum(part["size"] for part in self.index)

    def _open(self, name: str) -> pa.NativeFile:
        fs, path = open_folder(self._uri)
        return fs.open_input_file(f"{path}/{name}")

    @staticmethod
    def _read(
        file: pa.NativeFile, kind: np.dtype, first: int, count: int, base: int = 0
    ) -> np.ndarray:
        return np.frombuffer(
            file.read_at(int(count) * kind.itemsize, base + int(first) * kind.itemsize),
            kind,
            count,
        )

    def _entries(self, part: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in an index partition and their entries, using two reads for any number of keys."""
        size = part["size"]
        if not size:
            return keys[:0], np.zeros(0, ENTRY_DTYPE)
        with self._open(part["file"]) as file:

            def read_at_indices(
                kind: np.dtype, indices: np.ndarray, base: int
            ) -> np.ndarray:
                return self._read(file, kind, indices.min(), np.ptp(indices) + 1, base)[
                    indices - indices.min()
                ]

            pilots = read_at_indices(
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_buckets(keys, size),
                base=0,
            )
            pilot_bytes = (
                perfect_hash.bucket_count(size) * perfect_hash.PILOT_DTYPE.itemsize
            )
            entries = read_at_indices(
                ENTRY_DTYPE,
                perfect_hash.compute_slots(keys, pilots, size),
                base=pilot_bytes,
            )
        is_present = entries["fingerprint"] == seeded_hash(keys, _FINGERPRINT_SEED)
        return keys[is_present], entries[is_present]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, including the end id, or None if it is not in the store."""
        part = self.index[zlib.crc32(str(doc_id).encode()) % len(self.index)]
        for entry in self._entries(part, np.array([doc_id], np.int64))[1]:
            with self._open(self.shards[entry["shard"]]["file"]) as file:
                return self._read(file, self.id_type, entry["offset"], entry["length"])
        return None

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, shard, offset, length) for each distinct `doc_id` in `keys` that exists in the store."""

        def lookup_locations(group: pa.Table) -> pa.Table:
            found_keys, entries = self._entries(
                self.index[group["part"][0].as_py()], group["doc_id"].to_numpy()
            )
            return pa.table(
                {"doc_id": found_keys}
                | {field: entries[field] for field in ("shard", "offset", "length")}
            )

        doc_ids = keys.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        return (
            doc_ids.select("doc_id", _index_partition_column(len(self.index)))
            .groupBy("part")
            .applyInArrow(lookup_locations, _LOCATION_SCHEMA)
        )

    def _fetch(
        self, id_type: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_offsets = lengths_to_offsets([shard["size"] for shard in self.shards])
        for shard, group in _group_by_shard(batches):
            chunks = (
                batch[rows]
                for batch in group
                for rows in slice_by_size(batch["length"].to_numpy(), IDS_PER_READ)
            )
            with self._open(self.shards[shard]["file"]) as file:
                for chunk in chunks:
                    starts, offsets = chunk["offset"].to_numpy(), lengths_to_offsets(
                        chunk["length"].to_numpy()
                    )
                    contiguous_runs = pairwise(run_offsets(starts - offsets[:-1]))
                    arrays = [
                        self._read(
                            file, self.id_type, starts[a], offsets[b] - offsets[a]
                        )
                        for a, b in contiguous_runs
                    ]
                    ids = to_binary_array(
                        np.concatenate(arrays).astype(id_type), offsets
                    )
                    columns = [
                        chunk["doc_id"],
                        chunk["shard"],
                        shard_offsets[shard] + starts,
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "shard", "start", "ids"]
                    )

    def read(self, keys: DataFrame, id_type: str = "<u4") -> DataFrame:
        """Return (doc_id, shard, start, ids) for each document `locate` finds. `start` is its global token offset.

        `ids` holds the raw bytes of a NumPy array of `id_type`, the format a trainer consumes.
        """
        locations = (
            self.locate(keys)
            .repartitionById(len(self.shards), "shard")
            .sortWithinPartitions("shard", "offset")
        )
        return locations.mapInArrow(
            partial(self._fetch, id_type),
            "doc_id bigint, shard int, start bigint, ids binary",
        )
