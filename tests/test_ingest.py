"""Tests for ingesting real files from a landing zone. All records, valid or corrupt, are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from stayline import CsvFormat, Warehouse, load_sources
from stayline.ingest.archive import restore_landing
from stayline.ingest.landing import open_lines, read_manifest
from stayline.ingest.records import parse_records
from stayline.sources.frames import create_small_dataframe
from stayline.sources.inputs import read_input
from stayline.sources.schemas import CSV_LINES
from tests.landing import LandingZone
from tests.rows import sorted_tuples

MIDNIGHT = datetime(2024, 2, 29)
LONG_TEXT = 'x,""' * 20_000

GOOD_RECORDS = {
    "v,e,p,2024-02-29,,NULL": ("v", "e", "p", MIDNIGHT, None, None),
    '"a""b,c", e ,p\\,"2024-02-29","","NULL"': (
        'a"b,c',
        " e ",
        "p\\",
        MIDNIGHT,
        None,
        None,
    ),
    'null,"""",#,2024-02-29T01:02:03.4,72.5,-0.5': (
        *("null", '"', "#"),
        datetime(2024, 2, 29, 1, 2, 3, 400000),
        *(73, -1),
    ),
    "v,e,p,2024-02-29,9223372036854775807.4,+007": (
        "v",
        "e",
        "p",
        MIDNIGHT,
        2**63 - 1,
        7,
    ),
    f"v,e,p,2024-02-29,{'0' * 50}1,1.{'4' * 50}9": ("v", "e", "p", MIDNIGHT, 1, 1),
    f'"{LONG_TEXT}",e,p,2024-02-29,1,1': (
        LONG_TEXT.replace('""', '"'),
        "e",
        "p",
        MIDNIGHT,
        1,
        1,
    ),
}
BAD_RECORDS = {
    "": ("shape", None),
    "v,e,p,2024-02-29,1": ("shape", None),
    "v,e,p,2024-02-29,1,1,": ("shape", None),
    'v,"e,p,2024-02-29,1,1': ("shape", None),
    'v, "e",p,2024-02-29,1,1': ("shape", None),
    'v,"",p,yesterday,1,1': ("missing", "encounter_id"),
    "v,e,p,2023-02-29,x,1": ("unreadable", "recorded_at"),
    "v,e,p,2024-02-29 10:00:60,1,1": ("unreadable", "recorded_at"),
    "v,e,p,2024-02-29 10:00:00Z,1,1": ("unreadable", "recorded_at"),
    "v,e,p,2024-02-29,72 ,1": ("unreadable", "heart_rate"),
    "v,e,p,2024-02-29,1,9223372036854775808": ("unreadable", "sp_02"),
}


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


def readings(*vital_ids):
    return [f"{vital_id},E1,P1,2024-01-01,70,98" for vital_id in vital_ids]


def loaded_ids(warehouse):
    return [
        vital_id for vital_id, *_ in sorted_tuples(warehouse.table("vitals").read())
    ]


def test_parse_records_casts_fields_or_reports_leftmost_error(spark):
    lines = [("f", 2, "vitals", 1, text) for text in [*GOOD_RECORDS, *BAD_RECORDS]]
    parsed = parse_records(
        create_small_dataframe(spark, lines, CSV_LINES), "vitals"
    ).collect()
    assert {r.line_text: tuple(r[5:11]) for r in parsed if not r.fault} == GOOD_RECORDS
    assert {r.line_text: tuple(r.fault) for r in parsed if r.fault} == BAD_RECORDS


def test_load_overwrites_table_unless_rejected(landing, warehouse, caplog):
    landing.deliver("one.csv", "vitals", 1, readings("a", "a"))
    landing.deliver("two.csv.gz", "vitals", 1, readings("b"))
    landing.deliver("stray.csv", "vitals", None, ["never read"])
    load_sources(landing.path, warehouse)
    assert loaded_ids(warehouse) == ["a", "a", "b"]
    assert warehouse.table("encounters").read().count() == 0

    landing.deliver("three.csv", "vitals", 2, [*readings("c"), ""])
    report = load_sources(landing.path, warehouse)
    assert sorted_tuples(report) == [
        ("vitals", 1, 2, 3, 0, True, 3),
        ("vitals", 2, 1, 2, 1, False, 3),
    ]
    assert loaded_ids(warehouse) == ["a", "a", "b"]
    assert "Rejected load 2 of vitals" in caplog.text

    landing.deliver("three.csv", "vitals", 2, readings("c"))
    load_sources(landing.path, warehouse)
    assert loaded_ids(warehouse) == ["c"]

    landing.deliver("four.csv", "vitals", 3, [])
    report = sorted_tuples(load_sources(landing.path, warehouse))
    assert report[1:] == [
        ("vitals", 2, 1, 1, 0, True, 1),
        ("vitals", 3, 1, 0, 0, True, 0),
    ]
    assert loaded_ids(warehouse) == []


def test_rerun_skips_processed_loads_and_restores_views(spark, landing, warehouse):
    landing.deliver("one.csv", "vitals", 1, readings("a"))
    first_report = sorted_tuples(load_sources(landing.path, warehouse))
    Path(landing.path, "one.csv").write_text("header\ncorrupted since\n")
    namespaced_warehouse = Warehouse(spark, warehouse.path, "reloaded")
    assert (
        sorted_tuples(load_sources(landing.path, namespaced_warehouse)) == first_report
    )
    assert sorted_tuples(spark.sql("SELECT vital_id FROM reloaded.vitals")) == [("a",)]


def test_line_numbering_handles_input_splits_and_special_file_names(
    spark, landing, settings
):
    file_names = ["plain.csv", "a b+c%20[1]{x}*.csv", "größe.csv.gz"]
    for name in file_names:
        landing.deliver(
            name, "vitals", 1, [f"line {n}" for n in range(2, 501)], ending="\r\n"
        )
    settings("spark.sql.files.maxPartitionBytes", "1500")
    settings("spark.sql.files.openCostInBytes", "1")
    with open_lines(landing.path, read_manifest(spark, landing.path)) as (lines, _):
        numbered_lines = sorted_tuples(
            lines.filter("line_no > 1").select("file_name", "line_no", "line_text")
        )
    assert set(numbered_lines) == {
        (name, n, f"line {n}") for name in file_names for n in range(2, 501)
    }


@pytest.mark.parametrize("truncated", [False, True])
def test_missing_or_truncated_file_raises_and_preserves_table(
    landing, warehouse, truncated
):
    landing.deliver("one.csv", "vitals", 1, readings("a"))
    load_sources(landing.path, warehouse)
    landing.announce("lost.csv", "vitals", 2)
    if truncated:
        Path(landing.path, "lost.csv").touch()
    with pytest.raises(Exception, match="lost.csv"):
        load_sources(landing.path, warehouse)
    assert loaded_ids(warehouse) == ["a"]


def test_rejects_path_traversal_in_manifest(landing, warehouse):
    landing.announce("../elsewhere.csv", "vitals", 1)
    with pytest.raises(ValueError, match="own folder"):
        load_sources(landing.path, warehouse)


def test_restored_files_match_archived_lines(spark, awkward_dir):
    archived_df = read_input(spark, awkward_dir, "csv_lines")
    expected_df = archived_df.filter("load_no IS NOT NULL AND source_table <> 'notes'")
    for lines_per_file in (50, None):
        landing_dir = restore_landing(archived_df, lines_per_file)
        with open_lines(landing_dir, read_manifest(spark, landing_dir)) as (lines, _):
            assert sorted_tuples(lines) == sorted_tuples(expected_df)
    assert (
        len(
            [
                gzip.decompress(file.read_bytes())
                for file in Path(landing_dir).glob("*.gz")
            ]
        )
        == 15
    )


def test_splitting_files_does_not_change_load_results(spark, awkward_dir):
    archived_df = read_input(spark, awkward_dir, "csv_lines").filter(
        "source_table = 'diagnoses'"
    )
    results = []
    for lines_per_file in (None, 40):
        warehouse = Warehouse.scratch(spark)
        report = load_sources(
            restore_landing(archived_df, lines_per_file), warehouse, ["diagnoses"]
        )
        results.append(
            (sorted_tuples(report), sorted_tuples(warehouse.table("diagnoses").read()))
        )
    assert results[0] == results[1]


@pytest.mark.parametrize(
    ("csv_format", "lines", "vital_id"),
    [
        (
            CsvFormat("|", "'", 2, ("-",)),
            ["h", "h", "'a|''b'|NULL||2024-02-29|-|'-'"],
            "a|'b",
        ),
        (
            CsvFormat("\t", "^", 0, (r"\N",)),
            ['^"^^^\tNULL\t\t2024-02-29\t\\N\t\\N'],
            '"^',
        ),
    ],
)
def test_custom_csv_format_overrides_all_defaults(
    landing, warehouse, csv_format, lines, vital_id
):
    landing.announce("other.txt", "vitals", 1)
    Path(landing.path, "other.txt").write_text("\n".join(lines))
    load_sources(landing.path, warehouse, csv_format=csv_format)
    loaded_rows = sorted_tuples(warehouse.table("vitals").read())
    assert loaded_rows == [(vital_id, "NULL", "", MIDNIGHT, None, None)]


def test_rejection_details_are_reported_until_load_is_fixed(landing, warehouse, caplog):
    bad_record = "v,e,p,yesterday,1,1"
    landing.deliver("bad.csv.gz", "vitals", 1, [*readings("a"), bad_record, ""])
    landing.deliver("header.csv", "vitals", 1, [])
    for _ in range(2):
        load_sources(landing.path, warehouse)
    assert sorted_tuples(warehouse.table("load_rejections").read()) == [
        ("bad.csv.gz", "vitals", 1, 3, 2, 2, "unreadable", "recorded_at", bad_record),
        ("header.csv", "vitals", 1, 0, 0, None, None, None, None),
    ]
    assert "first bad.csv.gz record 2 (unreadable: recorded_at)" in caplog.text
    landing.deliver("bad.csv.gz", "vitals", 1, readings("a"))
    load_sources(landing.path, warehouse)
    assert warehouse.table("load_rejections").read().isEmpty()
