import hashlib
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeline.llm import texts, tokenizing
from gaugeline.llm.bpe import BpeCodec
from gaugeline.llm.queries import TOKENIZER, bpe_round_trip
from gaugeline.llm.tokenizing import build_library_encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, create_dataframe, rows_of

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "a",
    "A",
    "the",
    "é",
    "́",
    "Σ",
    "7",
    "!",
    "<|endoftext|>",
]


@cache
def both(name):
    return BpeCodec(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


@cache
def encoders(name):
    codec, tokenizer = both(name)
    return codec.encoder(), build_library_encoder(tokenizer)


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_LEVEL_TOKENIZER])
@settings(
    max_examples=150,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_library_for_arbitrary_text(name, corpus):
    expected = [
        both(name)[1].encode(text, add_special_tokens=False).ids for text in corpus
    ]
    for encode in encoders(name):
        assert encode(pa.array(corpus, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [TOKENIZER, BYTE_LEVEL_TOKENIZER])
def test_encode_and_decode_match_library_for_edge_cases_and_long_texts(
    spark, monkeypatch, name
):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 200)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    codec, tokenizer = both(name)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        generate_text(0, 9000).replace(" ", ""),
        generate_text(1, 20_000),
    ]
    encoded_df = with_conflicting_columns(documents(spark, corpus)).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = rows_of(encoded_df.select("*", codec.decode("ids")))
    assert len(rows) == len(corpus)
    for text, ids, decoded in rows:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name != BYTE_LEVEL_TOKENIZER or decoded == (text or "")


def test_latin_character_tokenization_matches_library():
    codec, tokenizer = both(TOKENIZER)
    corpus = [
        f"a{char}B 1{char}2 !{char}? '{char} {char}{char}"
        for char in map(chr, range(0x250))
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in corpus]
    assert codec.encoder()(pa.array(corpus)).to_pylist() == expected


def test_splits_at_byte_pairs_absent_from_vocabulary():
    codec, _ = both(TOKENIZER)
    assert codec.joinable[ord("t"), ord("h")] and not codec.joinable[ord("%"), ord("{")]
    assert codec.fragments(pa.array([b"the", b"%{"]))[1].tolist() == [0, 1, 3]


def test_skips_unknown_ids_and_handles_empty_input(spark):
    codec, _ = both(TOKENIZER)
    ids_df = create_dataframe(
        spark, [([0, 10**6, None, -1, 2],), (None,), ([],)], "ids array<int>"
    )
    assert_rows(ids_df.select(codec.decode("ids")), [("! #",), ("",), ("",)])
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        BpeCodec(str(tmp_path / "other.json"))
