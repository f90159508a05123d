"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word is scored by its log-odds of occurring in toxic rather than clean text, under a Dirichlet prior. A linear scan
finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999). In clean text the best segment score follows an
extreme value distribution (Karlin and Altschul, 1990), which gives a segment's surprisal for a text of that length.
The surprisals of all significant segments are summed and mapped to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import mix64, offsets_to_row_indices, hash_strings
from gaugeline.llm.tables import materialise_table
from gaugeline.llm.texts import (
    chunk_slices,
    extract_letter_words,
    map_texts,
    lookup_indices,
    sanitise_text,
)

TOXICITY_THRESHOLD = 0.7

# Hierarchical prior: a word is smoothed towards its six-letter stem, that stem towards its four-letter stem, and
# that one towards the corpus. This lets unseen inflections of a toxic stem contribute to the score.
STEM_LENGTHS = (4, 6)
PRIOR_STRENGTH = 8.0

# Log-odds below this reflect the language or topic of the labelled texts, and are set to zero.
MIN_LOG_ODDS = 2.0

# Penalty subtracted from each word's log-odds. Neutral text must score negative, or one segment would span the document.
WORD_COST = 0.02

# Dampened evidence grows linearly up to about this value, and logarithmically beyond it.
EVIDENCE_SCALE = 8.0

# Calibration scores each labelled text with log-odds learned from the other folds only.
NUM_FOLDS = 4

_PREDICTION_SCHEMA = "score double, evidence double, passages array<struct<start int, stop int, score double, e_value double>>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "score": pa.float64(),
        "e_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def _find_all_maximal_segments(prefix_sums: list[float]) -> list[tuple[int, int]]:
    """Return all maximal segments, given the prefix sums before and after each score.

    Each candidate segment links to the nearest earlier one with a lower starting sum, so none is scanned twice.
    """
    segments = []
    for stop in range(1, len(prefix_sums)):
        if prefix_sums[stop] <= prefix_sums[stop - 1]:
            continue
        start, predecessor = stop - 1, len(segments) - 1
        while True:
            while (
                predecessor >= 0
                and prefix_sums[segments[predecessor][0]] >= prefix_sums[start]
            ):
                predecessor = segments[predecessor][2]
            if (
                predecessor < 0
                or prefix_sums[segments[predecessor][1]] >= prefix_sums[stop]
            ):
                break
            start, _, back_pointer = segments[predecessor]
            del segments[predecessor:]
            predecessor = back_pointer
        segments.append((start, stop, predecessor))
    return [(start, stop) for start, stop, _ in segments]


def find_maximal_segments(
    scores: np.ndarray, min_score: float
) -> tuple[list[tuple[int, int, float]], float]:
    """Return (start, stop, score) for each maximal segment scoring at least `min_score`, and the best score overall.

    No segment crosses a new minimum of the prefix sum, so only the spans between minima that gain at least
    `min_score` need an element-by-element scan.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    gains = prefix_sums - np.minimum.accumulate(prefix_sums)
    best_score, segments = float(gains.max()), []
    if best_score >= min_score:
        span_offsets = np.append(np.flatnonzero(gains == 0), len(gains))
        for span_index in np.flatnonzero(
            np.maximum.reduceat(gains, span_offsets[:-1]) >= min_score
        ):
            offset = int(span_offsets[span_index])
            span_sums = prefix_sums[offset : span_offsets[span_index + 1]].tolist()
            candidates = (
                (offset + start, offset + stop, span_sums[stop] - span_sums[start])
                for start, stop in _find_all_maximal_segments(span_sums)
            )
            segments += [segment for segment in candidates if segment[2] >= min_score]
    return segments, best_score


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return the word prefixes for each stem length, shortest first, followed by the full words."""
    return [
        *(pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS),
        words,
    ]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds tables for each stem length and for full words, limited to forms that are or have a predictive stem."""

    levels: list[tuple[pa.Array, np.ndarray]]

    @classmethod
    def of(
        cls, words: pa.Array, clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from word counts in clean and toxic text."""
        class_priors = np.array([clean_counts.sum() + 1, toxic_counts.sum() + 1]) / (
            clean_counts.sum() + toxic_counts.sum() + 2
        )
        class_probs = np.repeat(class_priors[:, None], len(words), axis=1)
        levels = []
        parent_log_odds = np.zeros(len(words), np.float32)
        for stems in _extract_stems(words):
            encoded = stems.dictionary_encode()
            stem_ids = encoded.indices.to_numpy()
            counts = np.array(
                [
                    np.bincount(stem_ids, clean_counts),
                    np.bincount(stem_ids, toxic_counts),
                ]
            )
            class_probs = (counts[:, stem_ids] + PRIOR_STRENGTH * class_probs) / (
                counts.sum(axis=0)[stem_ids] + PRIOR_STRENGTH
            )
            log_odds = np.log(
                class_probs[1] / class_probs[0] * class_priors[0] / class_priors[1]
            ).astype(np.float32)
            log_odds[log_odds < MIN_LOG_ODDS] = 0
            changed_indices = np.flatnonzero(log_odds != parent_log_odds)
            changed_stem_ids, first_indices = np.unique(
                stem_ids[changed_indices], return_index=True
            )
            levels.append(
                (
                    encoded.dictionary.take(changed_stem_ids),
                    log_odds[changed_indices[first_indices]],
                )
            )
            parent_log_odds = log_odds
        return cls(levels)

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each word's longest form in the lexicon, or 0 if there is no match."""
        result = np.zeros(len(words))
        for stems, (vocabulary, log_odds) in zip(_extract_stems(words), self.levels):
            indices = lookup_indices(stems, vocabulary)
            result[indices >= 0] = log_odds[indices[indices >= 0]]
        return result


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier based on the statistical significance of high-scoring segments.

    Clean text of n words is expected to contain `k * n * exp(-decay * s)` segments that score s or more.
    That number is a segment's e-value, and a segment is significant if it is at most 1. `slope` and `intercept`
    map the evidence, the sum of -log(e-value), to a probability.
    """

    lexicon: Lexicon
    decay: float = 1.0
    log_k: float = -2.0
    slope: float = 6.0
    intercept: float = -5.0

    def _judge(self, texts: pa.Array) -> pa.Array:
        words, starts = extract_letter_words(texts)
        stops = starts + pc.utf8_length(words.distinct).to_numpy()[words.codes]
        scores = self.lexicon.log_odds(words.distinct)[words.codes] - WORD_COST
        predictions = []
        for doc_start, doc_stop in pairwise(words.offsets.tolist()):
            log_kn = self.log_k + np.log(max(doc_stop - doc_start, 1))
            segments, _ = find_maximal_segments(
                scores[doc_start:doc_stop], max(log_kn / self.decay, WORD_COST)
            )
            surprisals = [self.decay * score - log_kn for _, _, score in segments]
            evidence = float(sum(surprisals))
            passages = [
                (
                    starts[doc_start + start],
                    stops[doc_start + stop - 1],
                    score,
                    np.exp(-surprisal),
                )
                for (start, stop, score), surprisal in zip(segments, surprisals)
            ]
            predictions.append(
                (
                    _logistic(self.slope * _dampen_evidence(evidence) + self.intercept),
                    evidence,
                    passages,
                )
            )
        return pa.array(predictions, _PREDICTION_TYPE)

    def judge(self, text: Column | str) -> Column:
        """Return a struct column of `score` (the toxicity probability), `evidence`, and all significant `passages`.

        A passage covers the character range [`start`, `stop`). Texts are scanned in full, without truncation. Null
        texts and texts with no words have no passages and zero evidence.
        """
        return map_texts(text, self._judge, _PREDICTION_SCHEMA)


def _dampen_evidence(evidence):
    return np.arcsinh(evidence / EVIDENCE_SCALE)


def _logistic(value):
    return (1 + np.tanh(value / 2)) / 2


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return (text, toxic, weight, fold) for labelled documents, hash-sampled to about `max_bytes` per class."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(int(toxic) > 0)) AS toxic"))
    )
    doc_sizes = materialise_table(
        docs.selectExpr("doc_id", "octet_length(text) AS size").join(
            doc_labels, "doc_id"
        )
    )
    bytes_per_class = dict(doc_sizes.groupBy("toxic").agg(F.sum("size")).collect())
    clean_weight, toxic_weight = (
        max(1.0, (bytes_per_class.get(label) or 0) / max_bytes) for label in (0, 1)
    )
    weighted_labels = doc_sizes.selectExpr(
        "doc_id", "toxic", f"IF(toxic = 1, {toxic_weight}D, {clean_weight}D) AS weight"
    )
    sampled_labels = materialise_table(
        weighted_labels.filter(
            "pmod(xxhash64(doc_id), 1e12) * weight < 1e12"
        ).distinct()
    )
    # Pre-filter the documents on the same hash to avoid shuffling texts that cannot be sampled.
    candidate_docs = docs.filter(
        f"pmod(xxhash64(doc_id), 1e12) * {min(clean_weight, toxic_weight)}D < 1e12"
    )
    texts = candidate_docs.select("doc_id", sanitise_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialise_table(
        texts.selectExpr(
            "text", "toxic", "weight", f"int(pmod(xxhash64(text), {NUM_FOLDS})) AS fold"
        )
    )


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
            words, _ = extract_letter_words(chunk["text"])
            row_indices = offsets_to_row_indices(words.offsets)
            padded_hashes = np.zeros(len(row_indices) + len(chunk) + 1, np.uint64)
            positions = np.arange(len(row_indices)) + row_indices + 1
            padded_hashes[positions] = hash_strings(words.distinct)[words.codes]
            context = (
                mix64(padded_hashes[positions - 1]) + padded_hashes[positions + 1]
            ).astype(np.int32)
            columns = [
                words.distinct.take(words.codes),
                context,
                chunk["toxic"].take(row_indices),
                chunk["fold"].take(row_indices),
            ]
            yield pa.record_batch(columns, names=["word", "context", "toxic", "fold"])


def _count_words(sample: DataFrame, max_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent words and their counts by fold and class.

    A word counts once for each distinct pair of neighbours. Otherwise a toxic text with many near-duplicates would
    make all its neutral words look toxic.
    """
    contexts = sample.mapInArrow(
        _extract_word_contexts, "word string, context int, toxic int, fold int"
    )
    count_exprs = [
        F.expr(f"int(count_if(fold = {fold} AND toxic = {label}))")
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    ]
    counts = (
        contexts.groupBy("word", "context", "toxic")
        .agg(F.min("fold").alias("fold"))
        .groupBy("word")
        .agg(F.count("*").alias("contexts"), *count_exprs)
        .orderBy(F.desc("contexts"), F.xxhash64("word"))
        .limit(max_words)
        .toArrow()
    )
    count_matrix = np.array([column.to_numpy() for column in counts.columns[2:]])
    return counts["word"].combine_chunks(), count_matrix.reshape(
        NUM_FOLDS, 2, len(counts)
    )


def _compute_best_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    words, _ = extract_letter_words(texts)
    scores = model.lexicon.log_odds(words.distinct)[words.codes] - WORD_COST
    spans = pairwise(words.offsets.tolist())
    return np.array(
        [
            (find_maximal_segments(scores[start:stop], np.inf)[1], stop - start)
            for start, stop in spans
        ]
    )


def _compute_evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    return model._judge(texts).field("evidence").to_numpy()[:, None]


def _evaluate_out_of_fold(
    sample: DataFrame, models: list[ToxicityModel], score_fn
) -> np.ndarray:
    """Return each sampled text's label, weight and `score_fn` output, using the model that held out its fold."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, model in enumerate(models):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in (
                    held_out[rows] for rows in chunk_slices(held_out["text"])
                ):
                    rows = np.column_stack(
                        [
                            chunk["toxic"],
                            chunk["weight"],
                            score_fn(model, chunk["text"]),
                        ]
                    )
                    yield pa.record_batch({"numbers": rows.tolist()})

    return np.array(
        sorted(
            sample.mapInArrow(score_batches, "numbers array<double>")
            .toArrow()["numbers"]
            .to_pylist()
        )
    )


def fit_extreme_values(
    best_scores: np.ndarray, lengths: np.ndarray
) -> tuple[float, float]:
    """Fit `decay` and `log_k` by maximum likelihood to the best scores of clean texts of the given lengths.

    Texts with no predictive word are left-censored: their best score is only known to be below `MIN_LOG_ODDS`. One
    pseudo-observation scores 1 above that limit, so that the fit exists even if all real texts are censored.
    """
    censoring_limit = MIN_LOG_ODDS - WORD_COST
    best_scores = np.append(
        np.maximum(best_scores, censoring_limit), censoring_limit + 1
    )
    lengths = np.append(lengths, 1)
    uncensored = best_scores[best_scores > censoring_limit]
    low = 0.05
    high = 20.0
    for _ in range(50):
        decay = (low + high) / 2
        weights = lengths * np.exp(-decay * (best_scores - censoring_limit))
        decay_too_small = 1 / decay > uncensored.mean() - np.average(
            best_scores, weights=weights
        )
        low, high = (decay, high) if decay_too_small else (low, decay)
    return decay, float(
        np.log(len(uncensored) / weights.sum()) + decay * censoring_limit
    )


def _fit_logistic(
    evidence: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit slope and intercept by damped Newton steps, with a weak L2 penalty towards `prior` to keep them finite."""
    features = np.column_stack([_dampen_evidence(evidence), np.ones(len(evidence))])
    coefficients = prior
    l2_penalty = 0.1
    weights = weights / weights.mean()
    for _ in range(100):
        probability = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (probability - targets)) + l2_penalty * (
            coefficients - prior
        )
        hessian = features.T * (
            weights * probability * (1 - probability)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return coefficients


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_bytes_per_class: int = 48 << 20,
    max_words: int = 300_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a label in `labels` (doc_id, toxic).

    Each class is downsampled to about `max_bytes_per_class` of text, and the lexicon keeps the `max_words` most
    frequent words. Null labels and ids are ignored, and a document with conflicting labels is treated as toxic.
    With no labelled text, the model flags nothing as toxic.
    """
    sample = _sample_labelled_docs(docs, labels, max_bytes_per_class)
    words, counts = _count_words(sample, max_words)
    total_counts = counts.sum(axis=0)
    model = ToxicityModel(Lexicon.of(words, *total_counts))
    lexicons = [
        Lexicon.of(words, *(total_counts - fold_counts)) for fold_counts in counts
    ]

    def score_held_out(texts: DataFrame, score_fn) -> np.ndarray:
        return _evaluate_out_of_fold(
            texts, [replace(model, lexicon=lexicon) for lexicon in lexicons], score_fn
        )

    _, _, best_scores, lengths = (
        score_held_out(sample.filter("toxic = 0"), _compute_best_scores)
        .reshape(-1, 4)
        .T
    )
    if lengths.any():
        decay, log_k = fit_extreme_values(best_scores, lengths)
        model = replace(model, decay=decay, log_k=log_k)
    targets, weights, evidence = (
        score_held_out(sample, _compute_evidence).reshape(-1, 3).T
    )
    if len(targets):
        slope, intercept = _fit_logistic(
            evidence, targets, weights, np.array([model.slope, model.intercept])
        )
        model = replace(model, slope=float(slope), intercept=float(intercept))
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`, preserving all columns."""
    return docs.filter(model.judge("text")["score"] < threshold)
