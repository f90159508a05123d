"""Encode texts to token ids, with a per-task cache so that each distinct word is encoded only once.

Words repeat so often that encoding a corpus is dominated by cache lookups. This requires a tokenizer that never
merges a word with the whitespace after it, which is validated when the tokenizer is loaded.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from gaugeline.llm.arrays import to_binary_array, to_list_array, raw_bytes
from gaugeline.llm.texts import SPACE, lookup_indices

CACHE_BYTES = 32 << 20

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_LETTER = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 256)
)
_LETTER_OF_BYTE = {byte: code_point for code_point, byte in _BYTE_OF_LETTER.items()}

# Lead byte ranges that cover the two-byte and three-byte UTF-8 whitespace characters.
_WIDE_SPACE_LEADS = {2: (0xC2, 0xC2), 3: (0xE1, 0xE3)}

# Printable Latin characters. They are already in NFC, and their category and casing match across Unicode versions.
_LATIN_WORD = r"\A ?[!-~\x{A1}-\x{17F}]*\z"

_PROBE_WORDS = [
    "It's",
    " 10",
    " o'clock,",
    "  sir!",
    "\n\nNew",
    " York",
    "\nis",
    " (far)",
    " ",
]

BatchEncoder = Callable[[pa.Array], pa.ListArray]


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_BYTE_OF_LETTER).encode("latin-1")


def bytes_to_token(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTER_OF_BYTE)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> Tokenizer:
    """Load and validate a byte-level tokenizer, disabling truncation and padding. Only the driver reads the file."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if "ByteLevel" not in json.dumps(json.loads(tokenizer.to_str())["pre_tokenizer"]):
        raise ValueError(f"{path} is no byte-level tokenizer.")
    joined_encoding = tokenizer.encode("".join(_PROBE_WORDS), add_special_tokens=False)
    if (
        joined_encoding.ids
        != tokenizer.encode(
            _PROBE_WORDS, is_pretokenized=True, add_special_tokens=False
        ).ids
    ):
        raise ValueError(f"{path} does not encode words independently of each other.")
    return tokenizer


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed whose preceding character is known not to be whitespace."""
    data, offsets = raw_bytes(texts)
    boundaries = 1 + np.flatnonzero(
        ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & (data[:-1] > SPACE)
    )
    for width, (low, high) in _WIDE_SPACE_LEADS.items():
        lead_bytes = data[np.maximum(boundaries - width, 0)]
        boundaries = boundaries[(lead_bytes < low) | (lead_bytes > high)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each row of the ragged array `indices`."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


class _EncodingCache:
    """Cache of the token ids `encode` returns for each string. Cleared once it exceeds `CACHE_BYTES`."""

    def __init__(self, encode: BatchEncoder):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def ids_of(self, strings: pa.BinaryArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated token ids for each row of a ragged array of strings."""
        if self._known.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        encoded = strings.dictionary_encode()
        dictionary_indices = lookup_indices(self._known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
            dictionary_indices >= 0
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
            self._known = pa.concat_arrays([self._known, cache_misses])
        return gather_and_concat(
            self._ids.take(cache_indices), encoded.indices, offsets
        )


class _PreTokenizer:
    """Split words into the pieces passed to a tokenizer's model.

    Delegates to the `tokenizers` library, except for Latin words when the config only lowercases them and extracts
    regex matches. That fast path is about ten times faster.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pattern = None
        whitespace_rule = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        if (config["normalizer"] or {}).get("normalizers") == [
            {"type": "NFC"},
            whitespace_rule,
            {"type": "Lowercase"},
        ]:
            match config["pre_tokenizer"].get("pretokenizers"):
                case [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]:
                    self._pattern = regex.compile(pattern)

    def _by_library(self, word: str) -> list[bytes]:
        normalized = self._normalizer.normalize_str(word) if self._normalizer else word
        return [
            token_to_bytes(piece)
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def pieces(self, words: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        fast_path_mask = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        ) & bool(self._pattern)
        pieces, offsets = [], [0]
        for word, use_fast_path in zip(
            words.to_numpy(zero_copy_only=False), fast_path_mask.tolist()
        ):
            pieces += (
                self._pattern.findall(word.lower())
                if use_fast_path
                else self._by_library(word)
            )
            offsets.append(len(pieces))
        return pa.array(pieces, pa.binary()), np.array(offsets)


class TextEncoder:
    """Callable that encodes an Arrow array of texts to token ids, passing only uncached pieces to `encode_pieces`.

    No special tokens are inserted, but an added token that appears in the text is encoded as its own id.
    """

    def __init__(self, tokenizer: Tokenizer, encode_pieces: BatchEncoder):
        config = json.loads(tokenizer.to_str())
        for token in config["added_tokens"]:
            has_rule = any(token[rule] for rule in ("single_word", "lstrip", "rstrip"))
            if (
                has_rule
                or re.search(r"\s", token["content"])
                or (token["normalized"] and config["normalizer"])
            ):
                raise ValueError(
                    f"The rules of the added token {token['content']!r} are not supported."
                )
        self._added = {
            token["content"]: [token["id"]] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._splitter = _PreTokenizer(tokenizer, config)
        self._words = _EncodingCache(self._encode_words)
        self._pieces = _EncodingCache(encode_pieces)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        words = words.view(pa.string())
        if not self._added_pattern.search(str(raw_bytes(words)[0], "utf-8")):
            return self._pieces.ids_of(*self._splitter.pieces(words))
        parts = pa.array(list(map(self._added_pattern.split, words.to_pylist())))
        added_token_ids = pa.array(
            list(map(self._added.get, parts.values.to_pylist())), pa.list_(pa.int32())
        )
        ids = pc.coalesce(
            added_token_ids, self._pieces.ids_of(*self._splitter.pieces(parts.values))
        )
        return gather_and_concat(ids, np.arange(len(ids)), parts.offsets.to_numpy())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._words.ids_of(*_split_before_whitespace(texts))


def build_library_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """Build an encoder that uses the tokenizer's own model to encode uncached pieces."""
    model = tokenizer.model

    def encode_pieces(pieces: pa.BinaryArray) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            ids += [token.id for token in model.tokenize(bytes_to_token(piece))]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    return TextEncoder(tokenizer, encode_pieces)
