"""Queries that run each operator with production settings on a folder of tables and return a compact report.

The folder contains ``documents``, ``embeddings``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
Text and token id outputs are reported as digests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tiffin.llm.decontamination import find_overlaps
from tiffin.llm.language import fit_language_model, identify_languages
from tiffin.llm.near_duplicates import cluster_near_duplicates
from tiffin.llm.neighbours import nearest_neighbours
from tiffin.llm.packing import pack_documents
from tiffin.llm.personal_data import find_personal_data
from tiffin.llm.repeated_bytes import remove_repeated_bytes
from tiffin.llm.repeated_words import remove_repeated_words
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity

# DuckDB versions of the reports that can be expressed in plain SQL.
SQL_DIR = Path(__file__).parent / "sql"

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
LANGUAGE_FOLD = {"folds": 3, "fold": 1}
TOXICITY_FOLD = {"folds": 5, "fold": 0}
QUERY_SPACING = 20
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Return a predicate for documents in the holdout fold, which is excluded from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with one third of the documents held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = held_out(**LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    prediction_cols = (
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "accepted",
    )
    return predictions.select("doc_id", is_held_out.alias("held_out"), *prediction_cols)


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing all 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk in the packed 4096-token sequences."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"), PACKING_TOKENIZER, END_ID
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four main kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 20-word sequences that occur earlier in the corpus."""
    return remove_repeated_words(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one fifth of the documents held out."""
    documents = read_table(spark, folder, "documents")
    is_held_out = held_out(**TOXICITY_FOLD)
    model = fit_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 1024-token context window."""
    counts = count_tokens(read_table(spark, folder, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlapping word count and matched benchmark items, based on shared 10-grams."""
    return find_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def _total_span_length() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
