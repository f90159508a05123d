"""Text quality filters based on word counts, repetition and distance from per-language reference distributions.

Each text has two histograms, one of character classes and one of common words. Each is compared with a language's
reference using the Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.arrays import to_list_array, offsets_to_row_indices
from gaugeline.llm.texts import (
    code_points,
    extract_letter_words,
    map_texts,
    lookup_indices,
    split_on_whitespace,
    translate,
    word_counts,
)

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "punctuation",
    "symbol",
    "other",
)

# Keyed by the first letter of the Unicode general category.
_CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_FIELDS) + (
    ", base_failed boolean, kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for text quality filtering.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` in repeated word trigrams.
    A histogram is checked only if it has at least `min_chars` characters or `min_letter_words` words. Its threshold
    is relaxed by `noise_allowance` times the divergence expected from sampling noise at that sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    min_letter_words: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.32
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over `CHARACTER_CLASSES` and common words, with a final bin for all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: pa.Array
    word_shares: np.ndarray


def _classify_character(character: str) -> int:
    if character.isspace():
        name = "line break" if character == "\n" else "space"
    elif character in SYMBOLS:
        name = "symbol"
    else:
        name = (
            "capital"
            if character.isupper()
            else _CLASS_OF_CATEGORY[unicodedata.category(character)[0]]
        )
    return CHARACTER_CLASSES.index(name)


def _build_histograms(
    text_indices: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        text_indices * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    points, offsets = code_points(texts)
    return _build_histograms(
        offsets_to_row_indices(offsets),
        translate(points, _classify_character),
        (len(texts), len(CHARACTER_CLASSES)),
    )


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-300)


def _compute_class_proportions(texts: pa.Array) -> pa.Array:
    proportions = _normalise_counts(_count_character_classes(texts))
    return to_list_array(
        proportions.ravel(), np.arange(len(texts) + 1) * proportions.shape[1]
    )


def js_distance(proportions: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `proportions` and `reference`."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((proportions + reference) / 2)
            - (entropy(proportions) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def build_language_references(
    docs: DataFrame, n_common_words: int = 24, max_languages: int = 500
) -> list[LanguageReference]:
    """Build a reference per `lang` from all its documents, for the top `max_languages` languages by document count.

    Character class proportions are medians across documents, so low-quality outliers do not skew the reference.
    """
    labelled = docs.where("lang IS NOT NULL AND text != ''").select("lang", "text")
    medians = [
        F.percentile_approx(F.col("shares")[i], 0.5)
        for i in range(len(CHARACTER_CLASSES))
    ]
    languages = (
        labelled.select(
            "lang",
            map_texts("text", _compute_class_proportions, "array<double>").alias(
                "shares"
            ),
        )
        .groupBy("lang")
        .agg(F.array(*medians).alias("shares"), F.count("*").alias("documents"))
        .orderBy(F.desc("documents"), "lang")
        .limit(max_languages)
        .collect()
    )
    class_shares = {
        row.lang: _normalise_counts(np.array(row.shares)) for row in languages
    }

    # The grouping sets add a total row per language with a null word, which always ranks first.
    counts = word_counts(labelled.where(F.col("lang").isin(list(class_shares))))
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("occurrences"), F.asc_nulls_first("word")
    )
    ranked = (
        counts.groupingSets([["lang", "word"], ["lang"]], "lang", "word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= n_common_words + 1)
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(rank, word, occurrences)))"))
    )
    references = []
    for lang, (total_row, *word_rows) in sorted(ranked.collect()):
        occurrences = [row.occurrences for row in word_rows]
        word_shares = _normalise_counts(
            np.array([*occurrences, total_row.occurrences - sum(occurrences)])
        )
        words = pa.array([row.word for row in word_rows], pa.string())
        references.append(
            LanguageReference(lang, class_shares[lang], words, word_shares)
        )
    return references


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode (first, second) pairs as compact integer codes."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_keys = np.unique(
        text_indices << 32
        | lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _compute_base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_on_whitespace(texts)
    text_indices = offsets_to_row_indices(words.offsets)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)).astype(np.int64)

    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_codes = text_indices[trigram_starts]
    for offset in range(3):
        trigram_codes = _encode_pairs(
            trigram_codes, words.codes[trigram_starts + offset]
        )
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        trigram_starts[np.bincount(trigram_codes)[trigram_codes] > 1, None]
        + np.arange(3)
    ] = True
    counts = (
        np.diff(words.offsets),
        sum_per_text(pc.utf8_length(words.distinct).to_numpy()[words.codes]),
        sum_per_text(
            pc.count_substring_regex(words.distinct, f"[{SYMBOLS}]").to_numpy()[
                words.codes
            ]
        ),
        _count_duplicate_lines(texts),
        sum_per_text(is_repeated),
    )
    return dict(zip(_COUNT_FIELDS, counts))


def _compare_histograms(
    counts: np.ndarray,
    reference: np.ndarray,
    least: int,
    limit: float,
    allowance: float,
) -> np.ndarray:
    """Return two rows: distances and distance-to-threshold ratios. Both are NaN for histograms with too few samples."""
    sample_size = counts.sum(axis=1)
    distance = np.where(
        sample_size >= max(least, 1),
        js_distance(_normalise_counts(counts), reference),
        np.nan,
    )
    sampling_noise = (len(reference) - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
    return np.array(
        [distance, distance / np.sqrt(limit**2 + allowance * sampling_noise)]
    )


def _compute_quality_metrics(
    references: list[LanguageReference], rules: QualityRules, texts: pa.Array
) -> pa.Array:
    class_histograms, (words, _) = _count_character_classes(
        texts
    ), extract_letter_words(texts)
    text_indices = offsets_to_row_indices(words.offsets)
    nearest_lang = np.full(len(texts), None)
    nearest_max_ratio, char_distance, word_distance, nearest_ratio_sum = np.full(
        (4, len(texts)), np.nan
    )
    for reference in references:
        n_bins = len(reference.word_shares)
        word_bins = lookup_indices(words.distinct, reference.common_words) % n_bins
        word_histograms = _build_histograms(
            text_indices, word_bins[words.codes], (len(texts), n_bins)
        )
        compare = partial(_compare_histograms, allowance=rules.noise_allowance)
        ref_char_distance, char_ratio = compare(
            class_histograms,
            reference.class_shares,
            rules.min_chars,
            rules.max_char_distance,
        )
        ref_word_distance, word_ratio = compare(
            word_histograms,
            reference.word_shares,
            rules.min_letter_words,
            rules.max_word_distance,
        )
        ratio_sum = np.nan_to_num(char_ratio) + np.nan_to_num(word_ratio)
        max_ratio = np.fmax(char_ratio, word_ratio)
        is_nearer = ~np.isnan(max_ratio) & ~(ratio_sum >= nearest_ratio_sum)
        (
            nearest_lang[is_nearer],
            nearest_max_ratio[is_nearer],
            nearest_ratio_sum[is_nearer],
        ) = (reference.lang, max_ratio[is_nearer], ratio_sum[is_nearer])
        char_distance[is_nearer], word_distance[is_nearer] = (
            ref_char_distance[is_nearer],
            ref_word_distance[is_nearer],
        )

    counts = _compute_base_counts(texts)
    too_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | too_repetitive
    metrics = counts | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~(nearest_max_ratio > 1),
        "reference_lang": pa.array(nearest_lang, pa.string()),
        "char_distance": pa.array(char_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }
    return pa.record_batch(metrics).to_struct_array()


def assess_quality(
    text: Column | str,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct of quality metrics for the full text, with a `kept` flag for texts that pass.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total character count.
    - `n_symbols`: characters in `SYMBOLS`. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a word trigram that occurs more than once. `base_failed`: see `QualityRules`.
    - `reference_lang`, `char_distance`, `word_distance`: the nearest reference (the first one on ties) and the
      distances to it. The document's own language label is ignored, so a wrong or missing label is not penalised.

    A distance is null, and its check passes, if the text is too short or there is no reference. Null text is
    treated as empty: all its counts are 0 and it fails the base rules.
    """
    return map_texts(
        text, partial(_compute_quality_metrics, references, rules), _METRICS_SCHEMA
    )


# DuckDB reference implementation of the base counts over a `documents` table, used by the tests.
BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
