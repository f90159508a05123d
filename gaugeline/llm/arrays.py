"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio constant: an odd multiplier whose multiples are well distributed.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split all rows into consecutive slices, each exceeding `limit` by at most the size of its last row."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_blocks(destination: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack narrow rows into one row of lists per `destination` to reduce shuffle overhead."""
    order = np.argsort(
        destination.astype(np.min_scalar_type(destination.max(initial=0))),
        kind="stable",
    )
    offsets = run_offsets(destination[order])
    packed = {
        name: to_list_array(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch(
        {"destination": destination[order[offsets[:-1]]].astype(np.int32)} | packed
    )


def unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    """Flatten the columns packed by `pack_blocks`."""
    return [
        pc.list_flatten(column).to_numpy()
        for column in blocks.drop_columns("destination").columns
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def seeded_hash(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit integers. Each seed selects an independent bijective hash function."""
    return mix64(
        mix64(values.astype(np.uint64))
        + (np.atleast_1d(seed).astype(np.uint64) + 1) * np.uint64(_GOLDEN_RATIO_64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by combining position-seeded hashes of its 8-byte words."""
    data, offsets = raw_bytes(strings)
    lengths = np.diff(offsets)
    word_counts = lengths // 8 + 1
    word_offsets = lengths_to_offsets(word_counts)
    positions = concat_ranges(np.zeros_like(word_counts), word_counts)
    sliding_words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    words = sliding_words[np.repeat(offsets[:-1], word_counts) + 8 * positions]
    words[word_offsets[1:] - 1] &= ((1 << 8 * (lengths % 8)) - 1).astype(np.uint64)
    return seeded_hash(
        np.add.reduceat(seeded_hash(words, positions), word_offsets[:-1]), lengths
    )


def window_hashes(
    values: np.ndarray, width: int, dtype: type[np.unsignedinteger]
) -> np.ndarray:
    """Hash every sliding window of `width` values by repeatedly doubling the window size."""
    multiplier = dtype(_GOLDEN_RATIO_64 & np.iinfo(dtype).max)
    hashes = (values.astype(dtype) + dtype(1)) * multiplier
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> 15
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= multiplier
        hashes = combined
        current_width = current_width + step
    return hashes
