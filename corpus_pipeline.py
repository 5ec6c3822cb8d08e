"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All stages except the last preserve the document schema. Null text is treated as empty; see
each operator's docstring for how it handles null ids and duplicate rows.

Usage: ``spark-submit corpus_pipeline.py <folder> <output>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.near_duplicates import drop_near_duplicates
from tiffin.llm.packing import pack_documents
from tiffin.llm.personal_data import mask_personal_data
from tiffin.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    TOXICITY_FOLD,
    held_out,
    read_table,
)
from tiffin.llm.toxicity import drop_toxic, fit_toxicity_model
from tiffin.session import build_session
from tiffin.storage.scratch import ScratchTables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model and drop the documents it flags. Held-out labels are excluded from training."""
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~held_out(**TOXICITY_FOLD)
    )
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since text around a match may leak the answer."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    masked_df = mask_personal_data(docs)
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    return pack_documents(docs, PACKING_TOKENIZER, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *early_stages, last_cleaning_stage, packing_stage = (stage for _, stage in STAGES)
    with ScratchTables() as scratch:
        for stage in early_stages:
            docs = scratch.advance(stage(spark, docs, sf_dir))
        docs = materialize(last_cleaning_stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark, each as <name>.parquet"
    )
    parser.add_argument("output", help="the new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
