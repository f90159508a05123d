"""Small test corpora. All texts, including the insults, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "ΟΔΟΣ İstanbul straße é J̌ ǅ",
    "no break   wide　 \x85 \x1c space\n\n\n",
    "日本語の文章には空白がない。😀🫨 \x00 ﻿",
    "It's <|endoftext|>they'LL<|startoftext|> <|ENDOFTEXT|> a</w>b",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "count",
    "size",
    "start",
    "stop",
    "spans",
    "whole",
    "place",
    "shard",
    "toxic",
    "slice_no",
    "a",
    "a.b",
]


def generate_text(
    seed, num_words: int, syllables: str = "ka ri to mu ne sa lo vi pe du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions, "doc_id"
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
