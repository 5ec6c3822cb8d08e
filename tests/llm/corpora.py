"""Small test corpora and assertion helpers. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.plain import Documents

# Extra input columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "spans text_hash start copies anchor count class_id toxic toxicity size place row item_ids digest n_words"


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> Documents:
    """Build documents with nulls, blanks, duplicates, control characters, mixed scripts, repetitive and long text."""
    passage = generate_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (None, passage),
        (None, None),
        (-(2**63), f"{generate_text(2, 30)} {passage}"),
        (2**63 - 1, passage.replace(" ", " \n", 40) + " " + generate_text(3, 30)),
        (5, generate_text(4, 60)),
        (5, generate_text(4, 60)),
        (6, "ab " * 400),
        (7, "\x00" * 450 + " \x1c\x85\xa0  " + "é" * 150),
        (
            8,
            "İstanbul ΣΟΦΟΣ straße 東京タワー नमस्ते 🙂🙂 é it's <|endoftext|>'ll 12,345.6",
        ),
        (9, f"{generate_text(5, 60_000)} {passage} {generate_text(5, 25)}"),
        (10, "z" * 3000),
    ]


def make_documents_df(
    spark: SparkSession, documents: Documents, partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame that also includes ``CONFLICTING_COLUMNS``."""
    ids, texts = ([row[column] for row in documents] for column in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = {
        name: lit(None if name == "size" else name).cast("string")
        for name in CONFLICTING_COLUMNS.split()
    }
    return spark.createDataFrame(table).repartition(partitions).withColumns(extra_cols)


def read_rows(
    input_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return _to_tuples(
        pq.read_table(Path(input_dir) / f"{table}.parquet", columns=list(columns))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting nested structs to tuples as well."""
    return _to_tuples(df.toArrow())


def assert_rows_equal(df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that rows match, including duplicate counts and ignoring order."""
    actual = Counter(map(repr, collect_rows(df)))
    expected = Counter(map(repr, expected_rows))
    assert (
        [row[:300] for row in actual - expected][:3]
        == [row[:300] for row in expected - actual][:3]
        == []
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    def convert(value: object) -> object:
        if isinstance(value, dict):
            return tuple(map(convert, value.values()))
        return list(map(convert, value)) if isinstance(value, list) else value

    return convert(table.to_pylist())
