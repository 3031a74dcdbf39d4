"""End-to-end CLI tests, from landing zone files to exit codes."""

from __future__ import annotations

import pytest

from stayline.catalog import discover_queries
from stayline.cli import main
from tests.landing import LandingZone
from tests.rows import sorted_tuples


@pytest.fixture
def landing(tmp_path):
    landing_zone = LandingZone(tmp_path / "landing")
    # Synthetic encounters, 40 days apart.
    encounters = [
        "A,P,Inpatient,Urgent,2024-01-01,2024-01-02",
        "B,P,Inpatient,Urgent,2024-02-11,",
    ]
    landing_zone.deliver("stays.csv", "encounters", 1, encounters)
    return landing_zone


def test_load_refresh_and_check_as_separate_steps(landing, warehouse):
    warehouse_args = ["--warehouse", warehouse.path]
    assert main(["load", "--landing", landing.path, *warehouse_args]) == 0
    assert (
        main(["refresh", *warehouse_args, "--at", "2024-03-01", "--horizon-days", "45"])
        == 0
    )
    mart = warehouse.table("readmission_mart").read()
    assert sorted_tuples(mart.select("encounter_id", "days_to_readmission")) == [
        ("A", 40),
        ("B", None),
    ]
    assert main(["check", *warehouse_args, "--at", "2024-03-01T23:00"]) == 0
    assert main(["check", *warehouse_args, "--at", "2024-03-02"]) == 1


def test_audit_compact_and_superseded_commands(landing, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.path]
    assert (
        main(
            [
                "deliver",
                "--landing",
                landing.path,
                *warehouse_args,
                "--namespace",
                "delivered",
            ]
        )
        == 0
    )
    assert warehouse.spark.table("delivered.int_readmission_flags").count() == 2
    mart = warehouse.table("readmission_mart")
    mart.append(mart.read().filter("encounter_id = 'A'"))
    assert main(["audit", *warehouse_args]) == 1
    failures_df = (
        warehouse.table("mart_failing_rows").read().select("check_name", "encounter_id")
    )
    assert sorted_tuples(failures_df) == [("encounter_id_unique", "A")] * 2

    assert (
        main(
            [
                "compact",
                "readmission_mart",
                *warehouse_args,
                "--by-month",
                "admission_date",
            ]
        )
        == 0
    )
    assert len(mart.read().inputFiles()) == 2
    capsys.readouterr()
    assert main(["superseded", "readmission_mart", *warehouse_args, "--keep", "1"]) == 0
    assert capsys.readouterr().out.count(f"{mart.path}/data-") == 2


def test_deliver_publishes_but_exits_nonzero_when_latest_load_is_rejected(
    landing, warehouse
):
    landing.deliver("broken.csv", "encounters", 2, ["made-up corrupt line"])
    assert (
        main(["deliver", "--landing", landing.path, "--warehouse", warehouse.path]) == 1
    )
    assert warehouse.table("readmission_mart").read().count() == 2


def test_run_writes_output_and_retains_job_tables(
    spark, awkward_dir, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    path_args = [
        "--data",
        awkward_dir,
        "--warehouse",
        warehouse.path,
        "--output",
        output_path,
    ]
    assert main(["run", "csv_bad_records", *path_args]) == 0
    assert sorted_tuples(spark.read.parquet(output_path)) == sorted_tuples(
        warehouse.table("csv_quarantine").read()
    )


def test_list_describes_every_query_on_one_line(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
