import json

import pytest

from meterhouse.cli import EXIT_CODE_FINDINGS, main, discover_queries
from meterhouse.layouts import YELLOW
from tests.builders import column, write_monthly_file, trip, write_lines


@pytest.fixture
def run(spark):
    def run_cli(command: str, *args: str, **options) -> int:
        flags = [
            f"--{name.replace('_', '-')}" + ("" if value is True else f"={value}")
            for name, value in options.items()
        ]
        return main([command, *args, *flags])

    return run_cli


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in discover_queries().values())


def test_query_command_writes_parquet_output(run, spark, odd_dir, tmp_path):
    assert run("query", "dim_vendors", data=odd_dir, output=tmp_path) == 0
    assert column(spark.read.parquet(str(tmp_path)), "vendorid") == [1, 4, 5]


def test_dataset_lifecycle_from_setup_to_build(
    run, dataset, lookup_dir, tmp_path, capsys
):
    dataset_options = {"dataset": dataset.name, "location": dataset.location}
    load_options = {**dataset_options, "deliveries": tmp_path}
    write_monthly_file(
        tmp_path, "2021-01", [trip(), trip("2021-01-06 00:00:00", fare_amount=0.0)]
    )
    write_monthly_file(tmp_path, "2021-02", [trip()])
    assert run("setup", **dataset_options) == 0
    assert run("load", **load_options, service="yellow", year=2021, month=1) == 0
    assert run("backfill", **load_options, first="2021-2") == 0
    assert run("watch", **load_options) == 0
    assert run("build", **dataset_options, lookups=lookup_dir) == EXIT_CODE_FINDINGS
    assert run("withdraw", **load_options, file=YELLOW.filename("2021-01")) == 0
    assert run("compact", **dataset_options) == 0
    sql = "SELECT concat('trips: ', count(*)) FROM int_trips"
    assert (
        run("build", **dataset_options, lookups=lookup_dir, full_refresh=True, sql=sql)
        == 0
    )
    assert "trips: 1" in capsys.readouterr().out


def test_withdraw_with_unreadable_source_leaves_dataset_unchanged(
    run, dataset, tmp_path, capsys
):
    dataset_options = {"dataset": dataset.name, "location": dataset.location}
    write_monthly_file(tmp_path, "2021-01", [trip()])
    write_monthly_file(tmp_path, "2021-02", [trip()])
    assert run("backfill", **dataset_options, deliveries=tmp_path) == 0
    # Simulate a source file being corrupted after the load.
    write_monthly_file(tmp_path, "2021-02", [trip(trip_distance="1.234")])
    assert (
        run(
            "withdraw",
            **dataset_options,
            deliveries=tmp_path,
            file=YELLOW.filename("2021-01"),
        )
        == EXIT_CODE_FINDINGS
    )
    assert column(dataset.read(YELLOW.table), "filename") == [
        YELLOW.filename("2021-01")
    ]
    assert run("ledger", **dataset_options) == 0
    assert capsys.readouterr().out.count("backfill\tloaded") == 2


def test_brand_prices_from_response_files(run, spark, tmp_path):
    products = [
        {"brand": "Ash", "price": 1},
        {"brand": "Ash", "price": 1.01},
        {"price": "9"},
    ]
    write_lines(tmp_path / "in/1.json", [json.dumps({"products": products}, indent=1)])
    write_lines(tmp_path / "in/2.json", ["<html>"])
    assert run("brand-prices", responses=tmp_path / "in", output=tmp_path / "out") == 0
    report_rows = (
        spark.read.parquet(str(tmp_path / "out/report")).orderBy("price_rank").collect()
    )
    assert [(row.brand, str(row.avg_price)) for row in report_rows] == [
        ("Ash", "1.01"),
        ("N/A", "None"),
    ]

    write_lines(tmp_path / "array.json", [json.dumps(products, indent=1)])
    assert (
        run("load-json", input=tmp_path / "array.json", output=tmp_path / "table") == 0
    )
    assert column(spark.read.parquet(str(tmp_path / "table")), "price") == [
        "1",
        "1.01",
        "9",
    ]


def test_predict_scores_file_with_trained_model(run, spark, odd_dir, tmp_path):
    write_monthly_file(tmp_path / "in", "2021-01", [trip(), trip(pulocationid=12345)])
    model_path = tmp_path / "model"
    output_path = tmp_path / "out"
    assert run("train", data=odd_dir, model=model_path) == 0
    assert (
        run("predict", input=tmp_path / "in", output=output_path, model=model_path) == 0
    )
    scored_df = spark.read.csv(str(output_path), header=True)
    assert scored_df.dropna(subset="predicted_tip_amount").count() == 2


def test_export_refresh_and_ask_run_on_data_directory(run, odd_dir, tmp_path):
    embedder = "meterhouse.retrieval.embedders:DEFAULT_EMBEDDER"
    assert run("export", data=odd_dir, output=tmp_path / "export", month="2020-12") == 0
    assert (
        run("refresh", data=odd_dir, table=tmp_path / "fact", policy="high-water") == 0
    )
    path_options = {"output": tmp_path / "answers", "store": tmp_path / "store"}
    assert run("ask", data=odd_dir, **path_options, embedder=embedder) == 0
    assert len(list((tmp_path / "export").iterdir())) == 2
