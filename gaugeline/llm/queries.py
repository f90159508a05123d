"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and `benchmark`
(item_id, text). Every query returns one row per document and does not modify the input directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.bpe import BpeCodec
from gaugeline.llm.decontamination import find_leaks
from gaugeline.llm.jaccard import jaccard_join
from gaugeline.llm.language_id import identify_languages
from gaugeline.llm.quality import assess_quality, build_language_references
from gaugeline.llm.repeats import (
    find_repeats,
    remove_spans_as_bytes,
    remove_spans_as_text,
    with_word_runs,
)
from gaugeline.llm.sharding import write_shards
from gaugeline.llm.tables import prepare_texts, read_corpus_table
from gaugeline.llm.token_store import write_token_store
from gaugeline.llm.tokenizing import (
    build_library_encoder,
    read_tokenizer,
    resolve_tokenizer_path,
)
from gaugeline.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from gaugeline.workspace import new_folder

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 16


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def _total_span_bytes(spans_col: str) -> Column:
    return F.expr(
        f"coalesce(aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start), 0)"
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels, excluding the third held out to evaluate the toxicity model."""
    return read_corpus_table(spark, sf_dir, "labels").filter(~_in_fold(1, 3))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the labels and return each document's toxicity probability and passage count."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    scored = docs.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), model.judge("text").alias("verdict")
    )
    prediction_expr = f"int(verdict.score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "verdict.score",
        prediction_expr,
        "size(verdict.passages) AS n_passages",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return each document's removed byte count, remaining text and digest.

    Passages of over 50 words are often shorter than 400 bytes. `n_repeated` counts the bytes in duplicates that meet
    either threshold, and `unrepeated_text` is the text with both kinds removed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    texts = prepare_texts(docs)
    repeated_spans = find_repeats(docs, min_length=400)
    passages = with_word_runs(
        repeated_spans, texts, min_words=51, min_length=400
    ).withColumnRenamed("spans", "passages")
    texts_with_spans = texts.join(repeated_spans, "doc_id", "left").join(
        passages, "doc_id", "left"
    )
    return texts_with_spans.select(
        "doc_id",
        F.expr("bigint(octet_length(text)) AS n_bytes"),
        _total_span_bytes("spans").alias("n_removed"),
        F.expr("bigint(coalesce(array_size(spans), 0)) AS n_spans"),
        F.sha2(remove_spans_as_bytes("text", "spans"), 256).alias("kept_sha256"),
        remove_spans_as_text("text", "spans").alias("text"),
        _total_span_bytes("passages").alias("n_repeated"),
        remove_spans_as_text(texts["text"], "passages").alias("unrepeated_text"),
    )


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to binary shards, and read each document back through the perfect hash index."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    tokenizer = read_tokenizer(resolve_tokenizer_path(TOKENIZER))
    output_dir = new_folder(spark, "tokens")
    store = write_token_store(
        docs,
        output_dir,
        build_library_encoder(tokenizer),
        tokenizer.get_vocab_size(),
        EOS_TOKEN_ID,
    )
    return store.read(docs, "<u4").selectExpr(
        "doc_id", "start", "length(ids) div 4 n_tokens", "crc32(ids) ids_crc32"
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards with equal row counts and return a manifest of the written rows."""
    shards = write_shards(
        read_corpus_table(spark, sf_dir, "documents"),
        new_folder(spark, "shards"),
        NUM_SHARDS,
    )
    return shards.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing a benchmark passage with up to 10% edits, and report the highest-coverage item."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    leak_summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_leaks"),
        F.expr("min(struct(-coverage, edits, item_id, coverage)) AS worst"),
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_leaks IS NOT NULL AS contaminated",
            "coalesce(n_leaks, 0) AS n_leaks",
            "worst.item_id",
            "worst.coverage",
            "worst.edits",
        )
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions = identify_languages(docs, docs.filter(~_in_fold(0, 5)))
    return predictions.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the text decoded from them."""
    codec = BpeCodec(resolve_tokenizer_path(TOKENIZER))
    encoded = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(coded.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances to the nearest language, and `kept` flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    assessed = docs.select(
        "doc_id",
        assess_quality("text", build_language_references(docs)).alias("quality"),
    )
    return assessed.select("doc_id", "quality.*")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with at least 80% Jaccard similarity on five-word shingles."""
    clusters = jaccard_join(
        read_corpus_table(spark, sf_dir, "documents"), n=5, percent=80
    ).documents
    return clusters.select("doc_id", "n_shingles", "component_id", "representative_id")
