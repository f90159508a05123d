"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark` tables.
All but the last preserve the input columns. Empty input produces empty output, and null or empty text passes
every filter and encodes to no token ids. From the second stage on, `doc_id` is unique: rows with a null id are
dropped, and duplicate ids are resolved by keeping the row with the maximum text value.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm.bpe import BpeCodec
from gaugeline.llm.decontamination import drop_contaminated
from gaugeline.llm.jaccard import drop_near_duplicates
from gaugeline.llm.queries import TOKENIZER, training_labels
from gaugeline.llm.repeats import remove_repeats
from gaugeline.llm.tables import read_corpus_table, materialise_table
from gaugeline.llm.tokenizing import resolve_tokenizer_path
from gaugeline.llm.toxicity import drop_toxic, fit_toxicity

# Remove repeated passages of over 50 words. The byte threshold catches long passages with fewer words,
# such as those in scripts without spaces.
MIN_REPEAT_WORDS = 51
MIN_REPEAT_BYTES = 280


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard similarity >= 80%), keeping the lowest id in each group."""
    return drop_near_duplicates(docs, n=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least `MIN_REPEAT_WORDS` or `MIN_REPEAT_BYTES`, and update `n_chars`."""
    return remove_repeats(docs, min_length=MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text and hash the decoded result, returning (doc_id, n_tokens, ids, decoded_sha256)."""
    encoded = docs.select(
        "doc_id",
        BpeCodec(resolve_tokenizer_path(TOKENIZER)).round_trip("text").alias("coded"),
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.ids",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_table(stage(spark, docs, sf_dir))
    return docs
