"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score
of its known n-grams, using the longest length with a match. The language with the highest total score is predicted.

The in-memory model is bounded in size. `identify_languages` looks up the remaining words with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from gaugeline.llm.tables import with_shuffle_hash_hint, materialise_table
from gaugeline.llm.texts import (
    chunk_slices,
    code_points,
    extract_letter_words,
    map_texts,
    lookup_indices,
    sanitise_text,
    word_counts,
)
from gaugeline.operators.joins import lookup_join

UNDETERMINED = "und"

# Sentinel `gram_length` for whole-word features.
WHOLE_WORD = 0

# Multiples of this step sum exactly in floating point, so totals do not depend on shuffle order.
GAIN_STEP = 2.0**-24

# Number of word batches to concatenate, to amortise the fixed cost of a model lookup.
BATCHES_PER_STEP = 8


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Pad each word with a space on both sides and return the n-grams with their source word indices."""
    points, offsets = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    windows = points[concat_ranges(offsets[:-1], counts)[:, None] + np.arange(length)]
    return pa.array(
        windows.view(f"<U{length}").ravel(), pa.string()
    ), offsets_to_row_indices(lengths_to_offsets(counts))


def _count_ngrams(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in (batch[rows] for rows in chunk_slices(batch["word"])):
            for length in range(1, longest + 1):
                ngrams, word_indices = _extract_ngrams(words["word"], length)
                ngram_table = pa.table(
                    words.select(["lang", "occurrences"]).take(word_indices)
                ).append_column("feature", ngrams)
                sums = ngram_table.group_by(
                    ["lang", "feature"], use_threads=False
                ).aggregate([("occurrences", "sum")])
                ngram_counts = sums.rename_columns({"occurrences_sum": "occurrences"})
                yield from ngram_counts.append_column(
                    "gram_length", pa.repeat(length, len(sums))
                ).to_batches()


def build_language_profiles(
    docs: DataFrame, longest_gram: int = 5, max_entries: int = 200_000
) -> DataFrame:
    """Compute (lang, gram_length, feature, frequency) from the full text of every document that has a `lang`.

    For words and for each n-gram length, `max_entries` rows are split equally between languages, and each language
    fills its quota with its most frequent features. This bounds the model size regardless of corpus size.
    """
    return _build_profiles_from_words(
        materialise_table(word_counts(docs)), longest_gram, max_entries
    )


def _build_profiles_from_words(
    words: DataFrame, longest_gram: int, max_entries: int
) -> DataFrame:
    schema = "lang string, feature string, occurrences bigint, gram_length bigint"
    ngrams = words.mapInArrow(partial(_count_ngrams, longest_gram), schema)
    group_keys = ["lang", "gram_length"]
    counts = materialise_table(
        ngrams.groupBy(*group_keys, "feature").agg(
            F.sum("occurrences").alias("occurrences")
        )
    ).unionByName(
        words.selectExpr(
            "lang", f"{WHOLE_WORD}L AS gram_length", "word AS feature", "occurrences"
        )
    )

    # Rank distinct counts rather than features to avoid sending all of a large language to one task.
    # Break frequency ties by hash bucket, so a large group of tied features is not dropped entirely.
    counts = counts.withColumn("tier", F.expr("pmod(xxhash64(feature), 64)"))
    language_quota = max_entries // max(1, words.select("lang").distinct().count())
    frequency_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("occurrences"), F.desc("tier")
    )
    cutoffs = (
        counts.groupBy(*group_keys, "occurrences", "tier")
        .agg(F.count("*").alias("features"))
        .withColumn(
            "total",
            F.expr("sum(occurrences * features)").over(Window.partitionBy(*group_keys)),
        )
        .withColumn("entries", F.sum("features").over(frequency_window))
        .filter(F.col("entries") <= language_quota)
        .groupBy(*group_keys, "total")
        .agg(F.expr("min(struct(occurrences, tier)) AS last_admitted"))
    )
    top_features = lookup_join(counts, materialise_table(cutoffs), group_keys).filter(
        "struct(occurrences, tier) >= last_admitted"
    )
    return top_features.selectExpr(
        *group_keys, "feature", "occurrences / total AS frequency"
    )


def _gain(frequency: np.ndarray, min_frequency: float) -> np.ndarray:
    return np.log(2 * frequency / min_frequency)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _verdicts(
    languages: pa.Array, sums: np.ndarray, n_words: np.ndarray, has_letter: pa.Array
) -> list[pa.Array]:
    """Return each text's predicted language and confidence score, given its total gain per language."""
    # Words are not independent, so confidence scales only with the square root of the word count.
    logits = (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(n_words, 1))[
        :, None
    ]
    language = pc.if_else(has_letter, languages.take(sums.argmax(axis=1)), UNDETERMINED)
    return [language, pc.if_else(has_letter, 1 / np.exp(logits).sum(axis=1), 0.0)]


@dataclass(frozen=True)
class _FeatureTable:
    """Sparse table of per-language gains for words, or for n-grams of a single length.

    A feature missing from a language is assigned half the minimum frequency. Log frequencies are stored as
    gains relative to that floor, so missing entries contribute zero.
    """

    features: pa.Array
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(
        cls, entries: pa.Table, languages: pa.Array, min_frequency: float
    ) -> "_FeatureTable":
        entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
        feature_counts = pc.value_counts(entries["feature"].combine_chunks())
        frequency = entries["frequency"].to_numpy()
        gain = _gain(frequency, frequency.min(initial=min_frequency))
        offsets = lengths_to_offsets(feature_counts.field("counts").to_numpy())
        return cls(
            feature_counts.field("values"),
            offsets,
            lookup_indices(entries["lang"], languages),
            gain,
        )

    def mean_gains(
        self, features: pa.Array, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zeros if none are known."""
        feature_indices = lookup_indices(features, self.features)
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        sizes = self.offsets[feature_indices + 1] - self.offsets[feature_indices]
        entry_indices = concat_ranges(self.offsets[feature_indices], sizes)
        flat_indices = (
            np.repeat(word_indices, sizes) * shape[1] + self.language[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self.gain[entry_indices], shape[0] * shape[1]
        ).reshape(shape)
        return (
            sums / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]
        )


class LanguageIdentifier:
    """Language classifier built from the output of `build_language_profiles`, or from a saved copy of it.

    `min_word_frequency` is the minimum frequency of the words looked up outside the model, if there are any.
    """

    def __init__(self, profiles: DataFrame, min_word_frequency: float = 1.0):
        entries = profiles.toArrow()
        self._rarest_word = min_word_frequency
        self.languages = pc.unique(entries["lang"]).sort()
        max_length = pc.max(entries["gram_length"]).as_py() or 0
        self._backoff = {
            length: _FeatureTable.of(
                entries.filter(pc.field("gram_length") == length),
                self.languages,
                min_word_frequency if length == WHOLE_WORD else 1.0,
            )
            for length in (WHOLE_WORD, *range(max_length, 0, -1))
        }

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for length, table in self._backoff.items():
            pending = words.take(unscored)
            features, word_indices = (
                (pending, np.arange(len(pending)))
                if length == WHOLE_WORD
                else _extract_ngrams(pending, length)
            )
            scores[unscored] = gains = table.mean_gains(
                features, word_indices, (len(unscored), len(self.languages))
            )
            unscored = unscored[~gains.any(axis=1)]
        return scores

    def _predict(self, texts: pa.Array) -> pa.Array:
        words, _ = extract_letter_words(texts)
        text_indices = offsets_to_row_indices(words.offsets)
        scores = self._word_scores(words.distinct)
        sums = np.column_stack(
            [
                np.bincount(text_indices, gains[words.codes], len(texts))
                for gains in scores.T
            ]
        )
        predictions = _verdicts(
            self.languages,
            sums,
            np.diff(words.offsets),
            pc.match_substring_regex(texts, r"\pL"),
        )
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])

    def score_frequent(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each (doc_id, text), total the gains of in-model words in `sums` and list the rest in `others`."""
        table = self._backoff[WHOLE_WORD]
        column_names = ["doc_id", "n_words", "has_letter", "sums", "others"]
        for batch in batches:
            for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
                words, _ = extract_letter_words(chunk["text"])
                text_indices, n_distinct = offsets_to_row_indices(words.offsets), len(
                    words.distinct
                )
                scores = table.mean_gains(
                    words.distinct,
                    np.arange(n_distinct),
                    (n_distinct, len(self.languages)),
                )
                sums = np.column_stack(
                    [
                        np.bincount(text_indices, gains[words.codes], len(chunk))
                        for gains in scores.T
                    ]
                )
                unscored = np.flatnonzero(~scores.any(axis=1)[words.codes])
                unscored_words = to_list_array(
                    words.distinct.take(words.codes[unscored]),
                    np.searchsorted(unscored, words.offsets),
                )
                text_stats = [
                    np.diff(words.offsets),
                    pc.match_substring_regex(chunk["text"], r"\pL"),
                ]
                yield pa.record_batch(
                    [
                        chunk["doc_id"],
                        *text_stats,
                        _matrix_to_list_array(sums.astype(float)),
                        unscored_words,
                    ],
                    column_names,
                )

    def score_others(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial gain sums per `row_no`, using each word's `entries` or backing off to its n-grams."""
        for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_STEP)):
            for chunk in (batch[rows] for rows in chunk_slices(batch["word"], times=3)):
                gains = np.zeros((len(chunk), len(self.languages)))
                entries = chunk["entries"].flatten()
                sizes = chunk["entries"].value_lengths().fill_null(0).to_numpy()
                gain_indices = offsets_to_row_indices(
                    lengths_to_offsets(sizes)
                ), lookup_indices(entries.field("lang"), self.languages)
                gains[gain_indices] = _gain(
                    entries.field("frequency").to_numpy(), self._rarest_word
                )
                if not sizes.all():
                    gains[sizes == 0] = self._word_scores(
                        chunk["word"].filter(sizes == 0)
                    )
                row_nos, row_indices = np.unique(
                    chunk["row_no"].to_numpy(), return_inverse=True
                )
                sums = np.column_stack(
                    [
                        np.bincount(row_indices, quantised)
                        for quantised in np.rint(gains.T / GAIN_STEP)
                    ]
                )
                yield pa.record_batch(
                    [row_nos, _matrix_to_list_array(sums * GAIN_STEP)],
                    ["row_no", "gains"],
                )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and a confidence `score` from 0 to 1, based on the full text.

        Returns `und` and 0 if the text is null or has no letters, or if the model has no languages. Ties, such as
        for an unseen script, resolve to the first language by name, with the score split equally.
        """
        if not len(self.languages):
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return map_texts(text, self._predict, "lang string, score double")


def _judge(
    languages: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = batch["sums"].flatten().to_numpy().reshape(-1, len(languages))
        predictions = _verdicts(
            languages, sums, batch["n_words"].to_numpy(), batch["has_letter"]
        )
        yield pa.record_batch(
            [batch["doc_id"], *predictions], ["doc_id", "lang", "score"]
        )


def identify_languages(
    docs: DataFrame,
    training_docs: DataFrame,
    longest_gram: int = 5,
    max_entries: int = 200_000,
) -> DataFrame:
    """Return (doc_id, lang, score) per row, matching a `LanguageIdentifier` with the full training vocabulary.

    Tasks hold the words within any language's `max_entries` quota, with their frequencies in all languages. The rest
    are joined to the full vocabulary, so only words missing from `training_docs` back off to the bounded n-grams.
    """
    words = materialise_table(word_counts(training_docs))
    totals = materialise_table(
        words.groupBy("lang").agg(
            F.sum("occurrences").alias("total"), F.min("occurrences").alias("least")
        )
    )
    min_frequency = totals.selectExpr("min(least / total)").first()[0]
    if min_frequency is None:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
    vocabulary = lookup_join(words, totals, ["lang"]).selectExpr(
        "lang", "word", "occurrences / total AS frequency"
    )

    # Include at least one word per language in the model, even if none fits within its quota.
    profiles = materialise_table(
        _build_profiles_from_words(words, longest_gram, max_entries)
    )
    top_words = (
        words.groupBy("lang")
        .agg(F.expr("max(struct(occurrences, word)).word AS word"))
        .select("word")
    )
    frequent_words = (
        profiles.filter(f"gram_length = {WHOLE_WORD}")
        .selectExpr("feature AS word")
        .union(top_words)
    )
    word_profiles = vocabulary.join(frequent_words, "word", "left_semi").selectExpr(
        "lang", f"{WHOLE_WORD}L AS gram_length", "word AS feature", "frequency"
    )
    model = LanguageIdentifier(
        profiles.filter(f"gram_length != {WHOLE_WORD}").unionByName(word_profiles),
        min_frequency,
    )

    id_field = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = f"{id_field}, n_words bigint, has_letter boolean, sums array<double>, others array<string>"
    scored = docs.select("doc_id", sanitise_text("text").alias("text")).mapInArrow(
        model.score_frequent, schema
    )
    scored = materialise_table(
        scored.withColumn("row_no", F.monotonically_increasing_id())
    )
    entries = vocabulary.groupBy("word").agg(
        F.expr("collect_list(struct(lang, frequency)) AS entries")
    )
    rare_word_gains = (
        lookup_join(
            scored.selectExpr("row_no", "explode(others) AS word"),
            materialise_table(entries),
            ["word"],
            "left",
        )
        .mapInArrow(model.score_others, "row_no bigint, gains array<double>")
        .groupBy("row_no")
        .agg(
            F.array(
                *(F.sum(F.col("gains")[i]) for i in range(len(model.languages)))
            ).alias("gains")
        )
    )
    total_gains = scored.join(
        with_shuffle_hash_hint(rare_word_gains), "row_no", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "has_letter",
        "coalesce(zip_with(sums, gains, (a, b) -> a + b), sums) AS sums",
    )
    return total_gains.mapInArrow(
        partial(_judge, model.languages), f"{id_field}, lang string, score double"
    )
