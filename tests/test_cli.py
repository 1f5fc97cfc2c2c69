"""Tests for the command-line interface."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from millage import RunConfig, cli
from millage.jobs import find_jobs
from millage.plans.billing.bills import read_bills_table
from tests.support import assert_matches_sql, rows


def test_every_job_is_a_documented_subcommand(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"refresh", *find_jobs()} <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, awkward_dir, warehouse):
    args = [
        "--roll-year",
        "2025",
        "--run-time",
        "2025-01-01",
        "--rate",
        "1=0.5",
        "--warehouse",
        warehouse.folder,
    ]
    bills_df = cli.run_job(
        spark,
        cli.build_parser().parse_args(["estimated_tax_bills", awkward_dir, *args]),
    )

    config = RunConfig(
        roll_year="2025",
        tax_year="2024",
        class_rates={**RunConfig().class_rates, 1: Decimal("0.5")},
    )
    assert rows(bills_df) == rows(read_bills_table(spark, awkward_dir, config))
    assert warehouse.expires_at("bills") == datetime(2025, 2, 26, tzinfo=UTC)


def test_map_options(spark, awkward_dir):
    args = [
        "--bounds",
        "40.75",
        "40.77",
        "-74",
        "-73",
        "--zoom",
        "19",
        "--no-touchscreen",
        "--selected",
        "none",
    ]
    points_df = cli.run_job(
        spark, cli.build_parser().parse_args(["map_layer", awkward_dir, *args])
    )
    assert rows(points_df.selectExpr("radius", "Latitude > 40.75").distinct()) == [
        (10.0, True)
    ]


def test_save_writes_result_and_fails_if_path_exists(spark, awkward_dir, tmp_path):
    command = ["available_periods", awkward_dir, "--save", str(tmp_path / "periods")]
    cli.main(command)
    assert_matches_sql(
        spark.read.parquet(command[-1]), awkward_dir, "available_periods"
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)
