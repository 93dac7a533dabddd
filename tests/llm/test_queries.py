"""Test the predefined queries and the pipeline on a sample dataset and a small synthetic dataset of known cases."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, raise_error, when
from tokenizers import Tokenizer

import corpus_pipeline
from tagtable.llm import packing, queries, queries_sql
from tagtable.llm.corpus import read_table
from tagtable.llm.runtime import write_checkpoint
from tagtable.sources import files
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.helpers import frame, write_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(1)
QUESTION = generate_text(RNG, 30)
CLEAN_DOCS = {
    n: generate_text(RNG, RNG.randint(100, 700), ["south", "north"][n % 2])
    for n in range(20)
}
DIRTY_DOCS = {
    20: CLEAN_DOCS[0],
    22: replace_random_words(RNG, CLEAN_DOCS[2], 1),
    24: f"{generate_text(RNG, 90)} {replace_random_words(RNG, QUESTION, 2)}",
    # Fake credential for testing.
    26: f"token: {'a1' * 12}\t {generate_text(RNG, 90)} ",
    28: None,
    30: "",
    32: "404 ... 500",
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, ["south", "north"][doc_id % 2], None, len(text or ""))
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    write_rows(
        data_dir / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [*rows, (34, "άγνωστη γλώσσα", None, "web", None)],
    )
    write_rows(
        data_dir / "benchmark.parquet", "item_id bigint, text string", [(1, QUESTION)]
    )
    vectors = [
        (0, [0.5, -0.3]),
        (1, [0.5, 0.1]),
        (2, [0.5, 0.1]),
        (3, None),
        (50, [float("nan"), 1]),
        (4, [None, 1]),
    ]
    write_rows(
        data_dir / "embeddings.parquet",
        "vec_id bigint, embedding array<float>",
        vectors,
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{packing.VOCABULARY}")


@pytest.mark.parametrize(
    "name", ["repeated_passages", "nearest_embeddings", "near_duplicate_components"]
)
def test_matches_sql(spark, small_dir, planted_dir, name):
    for data_dir in (small_dir, planted_dir):
        assert_matches_sql(
            getattr(queries, name)(spark, data_dir),
            connect(data_dir),
            getattr(queries_sql, name.upper()),
        )


def test_predicts_languages_of_held_out_documents(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_chunk_checksums(spark, planted_dir, tokenizer):
    for row in (
        queries.packed_chunks(spark, planted_dir).where(col("doc_id") < 34).collect()
    ):
        token_ids = np.array(
            [
                *tokenizer.encode(
                    (CLEAN_DOCS | DIRTY_DOCS)[row.doc_id] or "",
                    add_special_tokens=False,
                ).ids,
                2,
            ],
            "<u4",
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )
        assert row.offset + row.length <= 1024


def test_contamination_secret_and_shard_reports(spark, planted_dir):
    contaminated_df = queries.benchmark_contamination(spark, planted_dir).where(
        "contaminated"
    )
    assert collect_sorted_rows(contaminated_df.select("doc_id")) == [(24,)]

    spans = "assign:0:31,hex:7:31"
    secrets = {
        row[0]: row[1:] for row in queries.secret_spans(spark, planted_dir).collect()
    }
    assert secrets.pop(26) == (
        1,
        0,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert set(secrets.values()) == {(0, 0, 0, hashlib.sha256().hexdigest(), "")}

    shards = {
        row.doc_id: row for row in queries.balanced_shards(spark, planted_dir).collect()
    }
    assert {row.shard for row in shards.values()} == set(range(24)) and shards[
        0
    ].shard == shards[20].shard
    assert (shards[28].size, shards[28].text_crc32, shards[1].text_crc32) == (
        8,
        0,
        zlib.crc32(CLEAN_DOCS[1].encode()),
    )


def test_secret_assignment_spans_start_at_keyword(spark, tmp_path):
    # Fake credentials for testing.
    cases = [
        ('é😀 "API_Key" : "abc.de"', (1, 0, 0), "assign:4:22"),
        (
            f"{'0' * 24}apikey=AKIA{'A' * 16}",
            (1, 1, 1),
            "hex:0:25,assign:24:51,access:31:51",
        ),
        ("my_passwd=abcdef secret:'ghijkl'", (2, 0, 0), "assign:3:16,assign:17:31"),
        ("password = short", (0, 0, 0), ""),
        ("token: token: abcdef", (0, 0, 0), ""),
    ]
    write_rows(
        tmp_path / "documents.parquet",
        TEXTS_SCHEMA,
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
    )
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_pipeline_packs_only_cleaned_documents(spark, planted_dir, tokenizer):
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, planted_dir).orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    expected = CLEAN_DOCS | {26: DIRTY_DOCS[26].replace("a1" * 12, "<SECRET>")}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_pipeline_resumes_after_last_completed_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    def run_with_stages(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("secret_scan", first_stage), ("packing", second_stage)],
        )
        return corpus_pipeline.run_resumably(spark, planted_dir, str(tmp_path))

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn(
            "text",
            when(col("doc_id") == 26, raise_error("died")).otherwise(col("text")),
        )

    with pytest.raises(Exception, match="died"):
        run_with_stages(corpus_pipeline.mask_secrets, failing_stage)
    assert files.list_visible_names(spark, str(tmp_path)) == ["1-secret_scan"]

    masked_df = corpus_pipeline.mask_secrets(
        spark, read_table(spark, planted_dir, "documents"), planted_dir
    )
    expected_df = corpus_pipeline.pack_sequences(spark, masked_df, planted_dir)
    resumed_df = run_with_stages(failing_stage, corpus_pipeline.pack_sequences)
    columns = ["doc_id", "piece", crc32("ids")]
    assert collect_sorted_rows(resumed_df.select(columns)) == collect_sorted_rows(
        expected_df.select(columns)
    )


def test_stages_preserve_schema_with_duplicate_rows_and_null_ids(spark, planted_dir):
    rows = [(1, CLEAN_DOCS[0], "south", None, None)] * 2 + [
        (None, DIRTY_DOCS[26], None, None, 0),
        (None,) * 5,
    ]
    docs_df = input_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, rows), "_length", "length", "secrets"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_checkpoint(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(docs_df.select("doc_id", "n_chars")) == [
        (None, len(DIRTY_DOCS[26]) - 16),
        (1, None),
    ]
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, planted_dir)
        .select("doc_id")
        .distinct()
        .count()
        == 2
    )


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_rows(tmp_path / "benchmark.parquet", "item_id bigint, text string", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
