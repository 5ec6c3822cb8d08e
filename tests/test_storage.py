"""Tests for table replacement, merges and intermediate result storage."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from tests.builders import reset_catalog, local_path, make_order, to_sorted_tuples
from tiffin.queries.index import QUERIES
from tiffin.session import STORAGE_SETTINGS, storage_settings
from tiffin.storage.keyed import KeyedTable, MergeRule
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import ScratchTables, materialize
from tiffin.storage.tables import GOLD, ORDERS_RAW, Table
from tiffin.streaming.runner import append

NUMBERS = Table(GOLD, "numbers")
STOCK = MergeRule(
    Table(GOLD, "stock"),
    schema="item STRING, shelf STRING, units BIGINT",
    keys=("item",),
    added=("units",),
    keep_if="units > 0",
)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_failed_refresh_leaves_previous_table_readable(spark, lake, table_format):
    lake = Lakehouse(spark, replace(lake.config, table_format=table_format))
    lake.replace(NUMBERS, spark.range(2))
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "staged failure").isNull()
    )
    with pytest.raises(Exception, match="staged failure"):
        lake.replace(NUMBERS, failing_df)
    assert to_sorted_tuples(lake.read(NUMBERS)) == [(0,), (1,)]
    assert to_sorted_tuples(reset_catalog(lake).read(NUMBERS)) == [(0,), (1,)]
    assert to_sorted_tuples(lake.replace(NUMBERS, spark.range(1))) == [(0,)]


def test_replace_supports_self_overwrite_and_schema_changes(spark, lake):
    lake.replace(NUMBERS, spark.range(2))
    lake.replace(NUMBERS, lake.read(NUMBERS).withColumn("id", col("id") + 5))
    lake.replace(NUMBERS, lake.read(NUMBERS).withColumn("twice", 2 * col("id")))
    assert to_sorted_tuples(spark.sql(f"SELECT * FROM {lake.name(NUMBERS)}")) == [
        (5, 10),
        (6, 12),
    ]
    assert [folder.name[:12] for folder in lake.superseded(NUMBERS)] == ["v-0000000000"]


def test_replace_rejects_table_not_owned_by_lakehouse(spark, lake):
    spark.sql(f"CREATE VIEW {lake.name(NUMBERS)} AS SELECT 1L AS id")
    with pytest.raises(ValueError, match="does not belong"):
        lake.replace(NUMBERS, spark.range(2))


def test_keyed_table_rejects_table_written_by_replace(spark, lake):
    lake.replace(STOCK.table, spark.range(1))
    with pytest.raises(ValueError, match="another kind of job"):
        KeyedTable(lake, STOCK)


def test_merge_upserts_increments_and_deletes_idempotently(spark, lake):
    stock = KeyedTable(lake, STOCK)
    stock.merge(
        spark.createDataFrame(
            [("rice", "A", 5), ("salt", "A", 1), (None, "A", 1)], STOCK.schema
        ),
        0,
    )
    changes = [("rice", None, 2), ("salt", "A", -1), (None, "B", 1), ("tea", "C", 4)]
    changes_df = spark.createDataFrame(changes, STOCK.schema)
    stock.merge(changes_df, 1)
    stock.merge(changes_df, 1)

    expected = [(None, "B", 2), ("rice", None, 7), ("tea", "C", 4)]
    assert (
        to_sorted_tuples(stock.read())
        == to_sorted_tuples(lake.read(STOCK.table))
        == expected
    )
    assert to_sorted_tuples(stock.read_stored(before=1), "item", "units") == [
        (None, 1),
        ("rice", 5),
        ("salt", 1),
    ]


def test_full_compaction_limits_part_count(spark, lake):
    lake = Lakehouse(spark, replace(lake.config, batches_per_fold=2))
    stock = KeyedTable(lake, STOCK)
    batch_df = spark.sql("SELECT 'rice' AS item, 'A' AS shelf, 1L AS units")
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        stock.merge(batch_df, batch_id)
        assert to_sorted_tuples(lake.read(STOCK.table), "units") == [(batch_id + 1,)]

    active_files = stock.read().inputFiles() + stock.read_stored(before=5).inputFiles()
    assert len({local_path(file).parent for file in stock.read().inputFiles()}) == 2
    assert stock.superseded()
    assert not any(
        folder.name in file for folder in stock.superseded() for file in active_files
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, lake, table_format
):
    lake = Lakehouse(
        spark, replace(lake.config, batches_per_fold=1, table_format=table_format)
    )
    stock = KeyedTable(lake, STOCK)
    stock.merge(
        spark.sql(
            "SELECT string(id) AS item, md5(string(id)) AS shelf, 1L AS units FROM range(5000)"
        ),
        0,
    )
    for batch_id, item, units in [
        (1, "1", 1),
        (2, "2", -1),
        (3, "1", 1),
        (3, "1", 1),
        (4, "new", 9),
        (5, "1", 1),
    ]:
        stock.merge(
            spark.sql(f"SELECT '{item}' AS item, 'A' AS shelf, {units}L AS units"),
            batch_id,
        )

    for df in (stock.read(), lake.read(STOCK.table)):
        assert to_sorted_tuples(
            df.filter("units <> 1 OR item = '2'"), "item", "units"
        ) == [("1", 4), ("new", 9)]
        assert df.count() == 5000
    files = stock.read().inputFiles()
    assert all(
        file.endswith(table_format)
        and ("/full-0000000001" in file or "/folded-" in file)
        for file in files
    )
    active_files = files + stock.read_stored(before=5).inputFiles()
    assert not any(
        folder.name in file for folder in stock.superseded() for file in active_files
    )


def test_ad_hoc_query_leaves_no_database_behind(spark, inbox):
    databases = spark.catalog.listDatabases()
    result = QUERIES["revenue_by_restaurant"](spark, inbox.send(make_order()).folder)
    assert spark.catalog.listDatabases() == databases
    assert to_sorted_tuples(result, "total_revenue") == [(5.0,)]


def test_scratch_tables_are_deleted_on_advance_and_exit(spark):
    with ScratchTables() as scratch:
        first_df = scratch.advance(spark.range(1))
        first_file = local_path(first_df.inputFiles()[0])
        second_file = local_path(scratch.advance(first_df).inputFiles()[0])
        assert not first_file.exists() and second_file.exists()
    assert not second_file.exists()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert to_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_batch_and_streaming_writes_use_microsecond_timestamps(
    spark, inbox, lake, configure
):
    configure(dict.fromkeys(STORAGE_SETTINGS))
    streamed_df = append(lake, inbox.send(make_order()).data.message_feed(), ORDERS_RAW)
    for file in (
        streamed_df.inputFiles() + lake.replace(NUMBERS, streamed_df).inputFiles()
    ):
        assert pq.read_schema(local_path(file)).field("timestamp").type.unit == "us"


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    inbox, lake, configure, chosen, codec
):
    configure({"spark.sql.parquet.compression.codec": chosen})
    streamed_df = append(lake, inbox.send(make_order()).data.message_feed(), ORDERS_RAW)
    files = streamed_df.inputFiles() + lake.replace(NUMBERS, streamed_df).inputFiles()
    footers = [pq.read_metadata(local_path(file)) for file in files]
    assert {
        footer.row_group(0).column(1).compression
        for footer in footers
        if footer.num_rows
    } == {codec}


def test_storage_settings_respect_session_overrides_and_reset_on_exit(spark, configure):
    overridden_key, *unset_keys = STORAGE_SETTINGS
    configure({overridden_key: "1m", **dict.fromkeys(unset_keys)})
    with storage_settings(spark):
        with storage_settings(spark):
            assert spark.conf.get(overridden_key) == "1m"
        assert [spark.conf.get(key) for key in unset_keys] == [
            STORAGE_SETTINGS[key] for key in unset_keys
        ]
    assert [spark.conf.get(key, None) for key in STORAGE_SETTINGS] == ["1m"] + [
        None
    ] * len(unset_keys)
