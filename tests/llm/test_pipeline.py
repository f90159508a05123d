import string

import pyarrow.parquet as pq

import corpus_pipeline
from gaugeline.llm.queries import TOKENIZER
from gaugeline.llm.tables import materialise_table
from gaugeline.llm.tokenizing import read_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_arrow_table, rows_of


def write_corpus(data_dir, corpus, toxic_ids, benchmark_items):
    document_rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in corpus.items()
    ]
    tables = {
        "documents": create_arrow_table(
            document_rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": create_arrow_table(
            [(doc_id, int(doc_id in toxic_ids)) for doc_id in corpus],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_arrow_table(
            list(enumerate(benchmark_items)), "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_text("passage", 51)
    item = generate_text("item", 30)
    clean = dict(
        enumerate([*(generate_text(n, 150) for n in range(150)), *EDGE_CASE_TEXTS])
    )
    # Use a made-up word in place of real toxic language.
    toxic = {
        n: " grobnak ".join(generate_text(f"{n} {part}", 20) for part in range(5))
        for n in range(200, 230)
    }
    duplicates = {300: clean[0], 301: f"{clean[1]} more"}
    with_repeats = {
        400: f"{generate_text(400, 200)}!{passage}",
        401: f"{passage}?{generate_text(401, 200)}",
    }
    contaminated = {500: f"{generate_text(500, 100)} {item.upper()}"}
    data_dir = write_corpus(
        tmp_path,
        clean | toxic | duplicates | with_repeats | contaminated,
        toxic,
        [item],
    )
    without_repeats = {
        doc_id: text.replace(passage, "") for doc_id, text in with_repeats.items()
    }
    expected = [
        clean | duplicates | with_repeats | contaminated,
        clean | with_repeats | contaminated,
        clean | without_repeats | contaminated,
        clean | without_repeats,
    ]

    docs = input_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        docs = materialise_table(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes, name
        assert sorted(rows_of(docs["doc_id", "text", "n_chars"])) == [
            (doc_id, text, len(text or "")) for doc_id, text in expected_texts.items()
        ], name
    tokenizer = read_tokenizer(resolve_tokenizer_path(TOKENIZER))
    expected_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in expected[-1].items()
    }
    assert (
        dict(rows_of(corpus_pipeline.encode(spark, docs, data_dir)["doc_id", "ids"]))
        == expected_ids
    )


def test_removes_51_word_repeats_and_keeps_50_word_repeats(spark):
    letters = string.ascii_letters
    single_letters = " ".join(letters[:51])
    short_words = " ".join(f"{x}ka" for x in letters[:51])
    fifty_words = "o ".join(letters[:50])
    corpus = [
        f"<{single_letters}>",
        f"({single_letters})",
        f"one {short_words} two",
        short_words,
        f"<{fifty_words}>",
        f"({fifty_words})",
    ]
    result = corpus_pipeline.cut_repeated_passages(spark, documents(spark, corpus), "")
    assert dict(rows_of(result)) == {
        0: "<>",
        1: "()",
        2: "one  two",
        4: corpus[4],
        5: corpus[5],
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, [], [])).isEmpty()
