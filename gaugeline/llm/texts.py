"""Texts inside tasks: chunks of bounded size, their characters and their words."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    raw_bytes,
)

# A task works on this much text at a time, or on one document if that is longer.
CHUNK_BYTES = 2 << 20

SPACE = ord(" ")


class Words(NamedTuple):
    """The words of some texts, end to end. Equal words have equal codes, which index `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def _dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def chunk_slices(texts: pa.Array, times: int = 1) -> list[slice]:
    """Slices that hold about `times` chunks of text each."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 64, times * CHUNK_BYTES)


def sanitise_text(text: Column | str) -> Column:
    """A text as tasks get it: null is empty, and bytes that are not UTF-8 are replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, convert: Callable[[pa.Array], pa.Array], returns: str
) -> Column:
    """Apply a function from an array of texts to an array of results, chunk by chunk."""

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_slices(texts):
                yield convert(texts[rows])

    return F.arrow_udf(in_chunks, returns)(sanitise_text(text))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(str(raw_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def translate(points: np.ndarray, rule: Callable[[str], int]) -> np.ndarray:
    """The number that `rule` gives each character. The rule is asked once per distinct character."""
    table = np.bincount(points).astype("<u4")
    present = np.flatnonzero(table)
    table[present] = [rule(chr(point)) for point in present]
    return table[points]


def split_on_whitespace(texts: pa.Array) -> Words:
    """The runs of characters between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    filled = pc.binary_length(pieces.values).to_numpy() > 0
    return _dictionary_encode_words(
        pieces.values.filter(filled),
        lengths_to_offsets(filled)[pieces.offsets.to_numpy()],
    )


def _letter_or_space(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def extract_letter_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The runs of letters and combining marks in lower case, and the character of its text at which each begins."""
    points, offsets = code_points(texts)
    folded = np.insert(translate(points, _letter_or_space), offsets[:-1], SPACE)
    offsets = offsets + np.arange(len(offsets))
    inside = folded != SPACE
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    words = split_on_whitespace(pa.array([str(folded, "utf-32-le")]))._replace(
        offsets=np.searchsorted(starts, offsets)
    )
    return words, starts - np.repeat(offsets[:-1], np.diff(words.offsets))


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The position of each value among the known ones, or -1."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for rows in chunk_slices(batch["text"]):
            words, _ = extract_letter_words(batch["text"][rows])
            language = (
                languages.indices[rows]
                .to_numpy()
                .astype(np.int64)[offsets_to_row_indices(words.offsets)]
            )
            pairs, counts = np.unique(language << 32 | words.codes, return_counts=True)
            columns = [
                languages.dictionary.take(pairs >> 32),
                words.distinct.take(pairs & 0xFFFFFFFF),
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "word", "occurrences"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, occurrences) of the letter words of all documents that have a `lang`."""
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitise_text("text").alias("text")
    )
    partial = labelled.mapInArrow(
        _count_words, "lang string, word string, occurrences bigint"
    )
    return partial.groupBy("lang", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
