import struct
import zlib

import numpy as np
import pytest
from pyspark import TaskContext

from gaugeline.llm import perfect_hash, token_store
from gaugeline.llm.queries import EOS_TOKEN_ID, TOKENIZER, token_store_round_trip
from gaugeline.llm.token_store import TokenStore, write_token_store
from gaugeline.llm.tokenizing import (
    build_library_encoder,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_dataframe, rows_of


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(resolve_tokenizer_path(TOKENIZER))


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 8, 17, 1000, 100_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    for keys in (
        np.arange(size),
        np.random.default_rng(size).integers(-(2**63), 2**63, size),
    ):
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, size)], size
        )
        assert np.array_equal(np.sort(slots), np.arange(size))
        assert np.array_equal(perfect_hash.find_pilots(keys[::-1]), pilots)


@pytest.mark.parametrize(
    ("vocabulary_size", "id_type"), [(50_000, "<u2"), (70_000, "<u4")]
)
def test_documents_are_stored_in_order_and_retrievable_by_key(
    spark, tokenizer, tmp_path, vocabulary_size, id_type
):
    corpus = {
        7 * n - 20: text
        for n, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 30_000),
                *(generate_text(n, n) for n in range(40)),
            ]
        )
    }
    corpus |= {-(2**63): "lowest", 2**63 - 1: "twice"}
    docs = with_conflicting_columns(
        documents(spark, [*corpus.items(), (None, "no id"), (2**63 - 1, "once")])
    )
    write_token_store(
        docs,
        str(tmp_path / "the store"),
        build_library_encoder(tokenizer),
        vocabulary_size,
        EOS_TOKEN_ID,
    )
    store = TokenStore.at(spark, str(tmp_path / "the store"))
    expected = {doc_id: ids_of(tokenizer, corpus[doc_id]) for doc_id in sorted(corpus)}

    shard_bytes = b"".join(
        (tmp_path / "the store" / shard["file"]).read_bytes()
        for shard in store.shards
        if shard["file"]
    )
    all_token_ids = np.frombuffer(shard_bytes, id_type).tolist()
    assert all_token_ids == [token_id for ids in expected.values() for token_id in ids]
    assert len(store) == len(corpus)
    assert {doc_id: store.get(doc_id).tolist() for doc_id in corpus} == expected
    assert all(
        store.get(doc_id) is None for doc_id in range(400) if doc_id not in corpus
    )

    lookup_keys = list(corpus)[::2]
    rows = rows_of(
        store.read(
            create_dataframe(
                spark,
                [(key,) for key in [*lookup_keys, *lookup_keys, 2, None]],
                "doc_id bigint",
            )
        )
    )
    assert sorted(row[0] for row in rows) == sorted(lookup_keys)
    for doc_id, _, start, ids in rows:
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == expected[doc_id]
            == all_token_ids[start : start + len(ids) // 4]
        )


def test_ignores_files_from_failed_task_attempts(
    spark, tokenizer, tmp_path, monkeypatch
):
    original_write_shards = token_store._write_shards

    def fail_on_first_attempt(*args):
        for locations in original_write_shards(*args):
            yield locations
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    monkeypatch.setattr(token_store, "_write_shards", fail_on_first_attempt)
    corpus = [generate_text(n, 5) for n in range(3)]
    store = write_token_store(
        documents(spark, corpus),
        str(tmp_path / "s"),
        build_library_encoder(tokenizer),
        50_000,
        EOS_TOKEN_ID,
    )
    assert [store.get(n).tolist() for n in range(3)] == [
        ids_of(tokenizer, text) for text in corpus
    ]


def test_empty_store_returns_no_results_and_rejects_overwrite(
    spark, tokenizer, tmp_path
):
    args = (
        documents(spark, []),
        str(tmp_path / "s"),
        build_library_encoder(tokenizer),
        50_000,
        EOS_TOKEN_ID,
    )
    store = write_token_store(*args)
    assert store.get(0) is None and store.read(documents(spark, ["a"])).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(*args)
