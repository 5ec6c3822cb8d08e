"""End-to-end tests for the five-stage pipeline. The corpus, toxic terms and email addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)
from tiffin.llm.queries import END_ID, PACKING_TOKENIZER
from tiffin.llm.tokenizer import read_tokenizer_definition
from tiffin.storage.scratch import materialize

TOXIC_DOC_IDS = set(range(100, 130))
BENCHMARK_QUESTION = generate_text(77, 15)


def write_corpus(spark, corpus_dir, documents) -> str:
    docs_df = make_documents_df(spark, documents).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id, _ in documents]
    spark.createDataFrame(labels, "doc_id LONG, toxic INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id LONG, text STRING"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    documents = [
        (seed, generate_text(seed, 120) + " snarf" * 3 * (seed in TOXIC_DOC_IDS))
        for seed in range(100, 300)
    ]
    documents += [
        (300, generate_text(100, 120)),
        (301, apply_random_edits(generate_text(200, 120), 1, 0)),
        (302, f"{generate_text(302, 50)} {BENCHMARK_QUESTION}"),
        (303, "write to ann@example.org today"),
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents + make_edge_case_documents()
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df, dropped_ids = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in collect_rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        }
        docs_df = output_df
    # Document 300 is retained because its toxic near-duplicate is dropped before deduplication.
    assert dropped_ids == {
        "toxicity": TOXIC_DOC_IDS,
        "near_duplicates": {2, 3, 5, 301},
        "decontamination": {302},
        "personal_data": set(),
    }
    assert collect_rows(docs_df.filter("doc_id = 303").select("text", "n_chars")) == [
        ("write to [EMAIL] today", 22)
    ]


def test_pipeline_packs_filtered_and_masked_documents(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    assert packed_df.filter(col("doc_id").isin(*TOXIC_DOC_IDS, 301, 302)).isEmpty()
    token_bytes = b"".join(
        chunk
        for _, chunk in sorted(
            collect_rows(packed_df.filter("doc_id = 303").select("start", "ids"))
        )
    )
    expected = (
        Tokenizer.from_str(read_tokenizer_definition(PACKING_TOKENIZER))
        .encode("write to [EMAIL] today")
        .ids
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [*expected, END_ID]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
