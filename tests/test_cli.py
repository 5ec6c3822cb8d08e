"""The command line and the configuration file."""

from pathlib import Path

import pytest

import tiffin
from tests.builders import (
    reset_catalog,
    lexicon,
    local_path,
    make_order,
    make_review,
    to_sorted_tuples,
)
from tests.compare import assert_matches_sql
from tiffin.cli import main
from tiffin.config import load_config
from tiffin.plans import inspection
from tiffin.plans.pipeline import JOBS, Pipeline
from tiffin.queries.index import QUERIES
from tiffin.sources.topic import KafkaTopic
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import (
    INPUT_TABLES,
    LAYERS,
    ORDERS_BY_DATE,
    ORDERS_RAW,
    ORDERS_SILVER,
    SENTIMENT_BY_RESTAURANT,
)

PROJECT_ROOT = Path(tiffin.__file__).parents[1]

# These load the cleaned, enriched or gold tables in another way than "layers", so each needs its own lakehouse.
ALTERNATIVE_JOB_SEQUENCES = (
    ["topic-to-enriched", "topic-to-gold"],
    ["ingest", "update-gold"],
)


@pytest.fixture
def config(tmp_path, inbox, lake) -> str:
    inbox.deliver(reviews=[make_review("V1", "bad")], lexicon=lexicon(bad=-1)).send(
        make_order(), b""
    )
    lines = [
        "time_zone = 'Asia/Kolkata'",
        f"topic.path = '{inbox.path('order_messages')}'",
        *(
            f"lakehouse.{key} = '{getattr(lake.config, key)}'"
            for key in ("root", *LAYERS)
        ),
        *(
            f"inputs.{table.name} = '{inbox.path(table.name)}'"
            for table in INPUT_TABLES
        ),
    ]
    path = tmp_path / "pipeline.toml"
    path.write_text("\n".join(lines))
    return str(path)


def test_all_jobs_share_a_lakehouse_whose_tables_outlive_the_catalog(
    spark, lake, config, capsys
):
    alternatives = {name for names in ALTERNATIVE_JOB_SEQUENCES for name in names}
    main(
        [
            "run",
            *(name for name in JOBS if name not in alternatives),
            "gold",
            "--config",
            config,
        ]
    )
    reset_catalog(lake)
    reopened = Pipeline(spark, load_config(config)).set_up().lake
    counts = dict(
        to_sorted_tuples(inspection.row_counts(reopened), "table_name", "row_count")
    )
    assert set(counts) == {
        table.name for table in (*lake.stored_tables(), *INPUT_TABLES)
    }
    assert counts["orders_raw"] == 2
    assert (
        counts["orders_quarantine"]
        == counts["customer_sessions"]
        == counts["negative_review_alerts"]
        == 1
    )

    def output_of(*arguments: str) -> str:
        main([*arguments, "--config", config])
        return capsys.readouterr().out.replace(" ", "")

    assert "|17|1|" in output_of(
        "show", "gold", "orders_by_hour", "--top", "total_orders"
    )
    assert "|R1|5.0|0|0.0|1|5.0|5.0|" in output_of("query", "net_revenue_by_restaurant")
    assert "|C1|10|1|5.0|1|1|1|" in output_of(
        "query", "customer_loyalty_scores", "--as-of", "2024-02-15"
    )
    assert "|V1|O1|C1|R1|bad|3|" in output_of("query", "sentiment_incremental")
    assert "|2|1|1|1|5.0|1|5.0|5.0|1|true|true|" in output_of(
        "report", "reconciliation"
    )
    assert "|top_customers|C1|NULL|NULL|NULL|1|1|5.0|0|" in output_of("report", "gold")
    assert len(output_of("superseded").splitlines()) == 3
    assert "|2024-02-05|1|1|5.0|" in output_of("backfill", "2024-02-01", "2024-02-29")


@pytest.mark.parametrize("names", ALTERNATIVE_JOB_SEQUENCES)
def test_the_other_routes_reach_the_gold_layer(spark, inbox, lake, config, names):
    main(["run", *names, "--config", config])
    assert_matches_sql(
        spark.table(f"{lake.config.gold}.revenue_by_restaurant"),
        inbox.folder,
        "revenue_by_restaurant",
    )


def test_a_pipeline_that_first_ran_before_any_message_carries_on_in_a_new_session(
    spark, inbox, lake, config
):
    for file in inbox.data.messages().inputFiles():
        local_path(file).unlink()
    for arrivals in ([], [make_order()]):
        for body in arrivals:
            inbox.send(body)
        reset_catalog(lake)
        main(
            [
                "run",
                "ingest",
                "clean",
                "current-orders",
                "best-sellers",
                "--config",
                config,
            ]
        )
        main(["backfill", "2024-02-05", "2024-02-05", "--config", config])
        assert (
            lake.read(ORDERS_SILVER).count()
            == lake.read(ORDERS_BY_DATE).count()
            == len(arrivals)
        )


def test_an_erasure_hands_over_to_a_second_pipeline(
    spark, lake, config, tmp_path, capsys
):
    customers = str(tmp_path / "customers")
    into = tmp_path / "successor.toml"
    spark.createDataFrame([("C1",)], "customer_id STRING").write.parquet(customers)
    main(["run", "layers", "--config", config])
    with Lakehouse.temporary(spark) as successor:
        into.write_text(
            Path(config).read_text().replace(lake.root.name, successor.root.name)
        )
        main(["erase", customers, "--config", config, "--into", str(into)])
        assert lake.root.uri in capsys.readouterr().out.splitlines()
        main(["run", "layers", "--config", str(into)])
        assert to_sorted_tuples(successor.read(ORDERS_RAW), "value") == [(b"",)]
        assert successor.read(SENTIMENT_BY_RESTAURANT).isEmpty()


def load_cheerful_model():
    return lambda texts: ["positive"] * len(texts)


@pytest.mark.parametrize(
    "setting, label",
    [
        (f"loader = '{__name__}:load_cheerful_model'", "positive"),
        ("classifier = 'sentiment_classifier'", "neutral"),
    ],
)
def test_the_review_job_takes_its_model_from_the_configuration(
    inbox, lake, config, setting, label
):
    inbox.deliver(
        review_labels=[
            {"review_id": "V1", "hand_label": "neutral", "is_holdout": False}
        ]
    )
    Path(config).write_text(f"{Path(config).read_text()}\nreview_model.{setting}")
    main(["run", "classify-reviews", "reviews", "--config", config])
    assert to_sorted_tuples(lake.read(SENTIMENT_BY_RESTAURANT)) == [
        ("R1", label, 1, 3.0)
    ]


def test_a_query_can_be_written_to_a_folder(spark, small, tmp_path):
    main(["query", "orders_by_hour", small, "--output", str(tmp_path / "hours")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "hours")), small, "orders_by_hour"
    )


def test_every_job_and_query_is_listed(capsys):
    main(["list"])
    assert {*JOBS, *QUERIES} <= set(capsys.readouterr().out.split())


def test_the_example_configuration_loads():
    example = load_config(PROJECT_ROOT / "pipeline.example.toml")
    assert example.topic == KafkaTopic(
        "broker.example.com:9093", username="orders-reader"
    )


@pytest.mark.parametrize(
    "line",
    ["lakehouse.glod = 'x'", "topic.glod = 'x'", "inputs.glod = 'x'", "glod = 'x'"],
)
def test_a_misspelt_key_is_reported(tmp_path, capsys, line):
    path = tmp_path / "pipeline.toml"
    path.write_text(f"lakehouse.root = 'lake'\ntopic.path = 'topic'\n{line}")
    with pytest.raises(SystemExit):
        main(["run", "layers", "--config", str(path)])
    assert "'glod'" in capsys.readouterr().err
