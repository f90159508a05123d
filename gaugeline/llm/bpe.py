"""Byte-pair encoding and decoding with forced boundaries.

If two bytes stand next to each other in no token of the vocabulary, no merge can ever join them. So a text can be
cut wherever they meet, and the fragments encoded independently. Fragments are short and repeat, which lets a task
encode each distinct one once and all of them side by side. The ids are those of the `tokenizers` library.
"""

import heapq
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    raw_bytes,
)
from gaugeline.llm.texts import map_texts
from gaugeline.llm.tokenizing import (
    TextEncoder,
    gather_and_concat,
    read_tokenizer,
    token_to_bytes,
    bytes_to_token,
)

# Side by side, a fragment costs the square of its length. Longer ones than this are merged through a heap.
MAX_VECTORISED_LENGTH = 48


class _MergeRules:
    """The merge rules. In a fragment, the pair with the lowest rank merges first, and of equal pairs the leftmost."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._never = len(rules)
        order = np.argsort(left << 32 | right)
        self._pairs = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._never).astype(np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[place] == pairs, self._ranks[place], self._never)

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the best merge in each row. `ranks` is that of each symbol with the next, and never for the last."""
        rows = np.arange(len(symbols))
        best = ranks.argmin(axis=1)
        last = symbols.shape[1] - 2
        merged = self._merged[ranks[rows, best]]
        before = np.arange(last + 1) < best[:, None]
        symbols, ranks = (
            np.where(before, matrix[:, :-1], matrix[:, 1:])
            for matrix in (symbols, ranks)
        )
        symbols[rows, best] = merged
        for changed, place in ((best > 0, best - 1), (best < last, best)):
            row, place = rows[changed], place[changed]
            ranks[row, place] = self._rank(symbols[row, place], symbols[row, place + 1])
        return symbols, ranks

    def _merge_long(self, symbols: list[int], rank_of: dict[int, int]) -> list[int]:
        size = len(symbols)
        following = list(range(1, size + 2))
        preceding = list(range(-1, size))
        heap = []

        def rank_at(place: int) -> int | None:
            has_pair = place >= 0 and symbols[place] >= 0 and following[place] < size
            return (
                rank_of.get(symbols[place] << 32 | symbols[following[place]])
                if has_pair
                else None
            )

        def offer(place: int) -> None:
            if (rank := rank_at(place)) is not None:
                heapq.heappush(heap, rank * size + place)

        for place in range(size):
            offer(place)
        while heap:
            rank, place = divmod(heapq.heappop(heap), size)
            if rank_at(place) == rank:
                absorbed = following[place]
                symbols[place], symbols[absorbed] = int(self._merged[rank]), -1
                following[place], preceding[following[absorbed]] = (
                    following[absorbed],
                    place,
                )
                offer(preceding[place])
                offer(place)
        return [symbol for symbol in symbols if symbol >= 0]

    def apply(self, values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """The ids of fragments that are given as a ragged array of single-byte ids."""
        lengths = np.diff(offsets)
        done_fragments = [np.zeros(0, np.int64)]
        done_ids = [np.zeros(0, np.int32)]
        long = np.flatnonzero(lengths > MAX_VECTORISED_LENGTH)
        rank_of = (
            dict(zip(self._pairs.tolist(), self._ranks.tolist())) if len(long) else {}
        )
        for fragment in long:
            ids = self._merge_long(
                values[offsets[fragment] : offsets[fragment + 1]].tolist(), rank_of
            )
            done_fragments.append(np.full(len(ids), fragment))
            done_ids.append(np.array(ids, np.int32))

        # Every merge shortens a row by one, so it joins the fragments that were that long to begin with.
        widest = min(MAX_VECTORISED_LENGTH, lengths.max(initial=0))
        fragments, (symbols, ranks) = np.zeros(0, np.int64), np.zeros(
            (2, 0, widest), np.int32
        )
        for width in range(widest, 0, -1):
            joining = np.flatnonzero(lengths == width)
            fresh = values[offsets[joining, None] + np.arange(width)]
            fresh_ranks = np.full(fresh.shape, self._never, np.int32)
            fresh_ranks[:, :-1] = self._rank(fresh[:, :-1], fresh[:, 1:])
            fragments = np.concatenate([fragments, joining])
            symbols = np.concatenate([symbols, fresh])
            ranks = np.concatenate([ranks, fresh_ranks])
            done = ranks.min(axis=1) == self._never
            done_fragments.append(np.repeat(fragments[done], width))
            done_ids.append(symbols[done].ravel())
            fragments, (symbols, ranks) = fragments[~done], self._merge_once(
                symbols[~done], ranks[~done]
            )

        fragment = np.concatenate(done_fragments)
        ids = np.concatenate(done_ids)[np.argsort(fragment, kind="stable")]
        return to_list_array(
            ids, lengths_to_offsets(np.bincount(fragment, minlength=len(lengths)))
        )


class BpeCodec:
    """A byte-level BPE tokenizer from a file of the `tokenizers` library, with or without an end-of-word mark."""

    def __init__(self, path: str):
        self._path = path
        settings = json.loads(read_tokenizer(path).to_str())
        self._check_supported(settings)
        vocabulary = settings["model"]["vocab"]
        suffix = settings["model"]["end_of_word_suffix"] or ""
        pairs = settings["model"]["merges"]
        self._merges = _MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        alphabet = bytes_to_token(bytes(range(256)))
        self._inner_id, self._final_id = (
            np.array([vocabulary[letter + end] for letter in alphabet], np.int32)
            for end in ("", suffix)
        )

        data, offsets = raw_bytes(
            pa.array(
                [token_to_bytes(token.removesuffix(suffix)) for token in vocabulary]
            )
        )
        token = offsets_to_row_indices(offsets)
        inside = token[:-1] == token[1:]
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[:-1][inside], data[1:][inside]] = True

        restores_bytes = settings["decoder"] is not None
        self._separator = b"" if restores_bytes else b" "
        spellings = {
            id_: token_to_bytes(token) if restores_bytes else token
            for token, id_ in vocabulary.items()
        }
        spellings |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        self._spellings = pa.array(
            [spellings.get(id_) for id_ in range(max(spellings) + 2)], pa.binary()
        )

    @staticmethod
    def _check_supported(settings: dict) -> None:
        model = settings["model"]
        decoder = settings["decoder"] or {"type": "ByteLevel"}
        unsupported = [
            key
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(key)
        ]
        if model["type"] != "BPE" or decoder["type"] != "ByteLevel":
            unsupported.append("any model but byte-level BPE")
        if unsupported:
            raise ValueError(f"Not supported: {', '.join(unsupported)}.")

    def fragments(self, pieces: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenised pieces cut at the forced boundaries: each fragment's single-byte ids, and offsets by piece."""
        data, offsets = raw_bytes(pieces)
        symbols = self._inner_id[data]
        ends = offsets[1:] - 1
        symbols[ends] = self._final_id[data[ends]]
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        return to_binary_array(symbols, cuts), np.searchsorted(cuts, offsets)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        fragments, by_piece = self.fragments(pieces)
        distinct = fragments.dictionary_encode()
        data, offsets = raw_bytes(distinct.dictionary)
        return gather_and_concat(
            self._merges.apply(data.view(np.int32), offsets // 4),
            distinct.indices,
            by_piece,
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        unknown = len(self._spellings) - 1
        numbers = ids.flatten().fill_null(unknown).to_numpy()
        spellings = self._spellings.take(
            np.where((numbers < 0) | (numbers > unknown), unknown, numbers)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if spellings.null_count:
            offsets = lengths_to_offsets(
                spellings.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(spellings.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def encoder(self) -> TextEncoder:
        """A function from an Arrow array of texts to their ids, for use inside tasks."""
        return TextEncoder(read_tokenizer(self._path), self._encode_pieces)

    def encode(self, text: Column | str) -> Column:
        """The ids of the whole text, without special tokens, truncation or padding. A null text has none."""
        return map_texts(text, self.encoder(), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """The text of ids, special tokens included. Unknown ids are skipped, and a null list is empty.

        A file with a byte-level decoder gives back the text. One without gives its tokens, joined by spaces.
        """

        def decode(lists: pa.Array) -> pa.Array:
            return self._decode(lists)

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of `ids` from `encode` and the text `decoded` from them, in a single pass."""
        encode = self.encoder()

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return map_texts(text, both, "ids array<int>, decoded string")
