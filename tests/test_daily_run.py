"""Test the daily pipeline from CSV files, as a scheduler would run it. All files and their errors are synthetic."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
import yaml

from orderlake.cli import main
from orderlake.config import DEFAULT_SETTINGS, Settings
from orderlake.plans.lake import Lake
from tests.builders import DAY_1, DAY_2, values, write_daily_drops

LINEAGE_COLUMNS = {"_source_file", "_batch_date", "_ingested_at"}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path, Settings(gold_marts=("top_products",)))


def revenue(lake):
    return values(lake.gold.read("top_products"), "total_revenue")


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_cli_runs_layers_and_reports_failure(spark, tmp_path):
    write_daily_drops(tmp_path, DAY_1, {}, {"order_id": "O2", "quantity": "5"})
    settings_path = tmp_path / "settings.yaml"
    settings_path.write_text(
        "silver_rules: {orders: {min_quantity: 3}}\ngold_marts: [top_products]\n"
    )
    common_args = ["--lake", str(tmp_path), "--settings", str(settings_path)]
    assert [
        main([command, *common_args, "--date", str(DAY_1)])
        for command in ("bronze", "silver", "gate")
    ] == [0, 0, 0]
    assert main(["gold", *common_args]) == 0
    assert (
        main(["run", *common_args, "--date", str(DAY_2)])
        == main(["gate", *common_args, "--date", str(DAY_2)])
        == 1
    )
    lake = Lake(spark, tmp_path)
    assert (lake.gold.marts(), revenue(lake)) == (["top_products"], [50.0])

    assert (
        main(
            [
                "export",
                "top_products",
                *common_args[:2],
                "--output",
                str(tmp_path / "export"),
                "--single-file",
            ]
        )
        == 0
    )
    (export_file,) = (tmp_path / "export").glob("*.csv")
    assert export_file.read_text().splitlines()[1:] == ["P1,Kettle,Kitchen,50.0,5.0"]


def test_cli_lists_and_runs_queries(spark, small_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_products: Completed revenue" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "top_products",
                "--tables",
                small_tables,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_example_settings_match_defaults():
    example_path = Path(__file__).parent.parent / "conf" / "settings.example.yaml"
    assert (
        Settings.from_mapping(yaml.safe_load(example_path.read_text()))
        == DEFAULT_SETTINGS
    )


@pytest.mark.parametrize(
    "document",
    [
        {"gold_marts": ["top_product"]},
        {"silver_rules": {"customers": {"dedupe_on": "email"}}},
        {
            "gate_checks": [
                {"table": "facts", "kind": "unique", "columns": ["order_id"]}
            ]
        },
        {"silver_rules": {"orders": {"minimum": 1}}},
        {
            "gate_checks": [
                {"table": "fact_orders", "kind": "at_most", "columns": ["quantity"]}
            ]
        },
    ],
)
def test_invalid_settings_are_rejected(document):
    with pytest.raises(ValueError):
        Settings.from_mapping(document)
