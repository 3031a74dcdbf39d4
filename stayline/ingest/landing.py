"""Read a landing folder of delivered CSV files (plain or gzip) and their manifest.

``manifest`` is a JSON Lines file, or a folder of them, with entries such as::

    {"file_name": "vitals_03.csv.gz", "source_table": "vitals", "load_no": 3}

An entry may set ``stored_as`` if the file is stored under another name. A large file may be split
into volumes, each with a header and an entry giving its ``volume`` number and ``stored_as``.
A file is loaded only if it has an entry with a load number. Add all entries for a load together,
because an accepted load is never reprocessed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayline.ingest.records import DEFAULT_FORMAT, CsvFormat, parse_lines
from stayline.operators.joins import broadcast_if_small
from stayline.operators.unions import union_all
from stayline.sources.files import Folder
from stayline.sources.schemas import SOURCES
from stayline.sources.scratch import (
    materialise,
    materialise_and_count,
    get_checkpoint_dir,
)

MANIFEST = "manifest"
MANIFEST_SCHEMA = """
    file_name string, source_table string, load_no bigint, stored_as string, volume bigint"""

FILE_KEY = ["file_name", "source_table", "load_no"]
SPLIT_KEY = ["source_table", "stored_as", "split_start"]

# SQL expression for the URL-decoded name of a row's source file.
STORED_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS stored_as"


class LandingData(NamedTuple):
    """Rows read from landing files, plus one summary row per file."""

    rows: DataFrame
    files: DataFrame


def read_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """Read the distinct manifest entries that have a load number and a known source table."""
    entries = spark.read.json(f"{landing}/{MANIFEST}", MANIFEST_SCHEMA, mode="FAILFAST")
    return (
        entries.filter(
            F.col("load_no").isNotNull() & F.col("source_table").isin(*SOURCES)
        )
        .withColumn("stored_as", F.coalesce("stored_as", "file_name"))
        .distinct()
    )


def _escape_glob_path(landing: str, name: str) -> str:
    if "/" in name or name.startswith((".", "_")):
        raise ValueError(
            f"The manifest may name only visible files of its own folder: {name!r}"
        )
    return f"{landing}/" + "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in name)


def _compute_split_offsets(
    staged: DataFrame, manifest: DataFrame, header_lines: int
) -> DataFrame:
    """Compute per-split offsets that map row IDs to line numbers within the volume and the file.

    A manifest entry for an empty file gets a single row with null offsets.
    """
    volume_cols = ["volume", "stored_as"]
    sort_cols = ["volume", "stored_as", "split_start"]
    volume_line_no = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY, *volume_cols).orderBy("split_start")
    )
    file_line_no = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY).orderBy(*sort_cols)
    )
    volume_index = (
        F.dense_rank().over(Window.partitionBy(*FILE_KEY).orderBy(*volume_cols)) - 1
    )
    return (
        staged.groupBy(*SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .join(manifest, ["source_table", "stored_as"], "right")
        .withColumn(
            "file_offset", file_line_no - volume_index * header_lines - F.col("last_id")
        )
        .withColumn(
            "volume_offset", F.when(volume_index > 0, volume_line_no - F.col("last_id"))
        )
    )


@contextmanager
def open_lines(
    landing: str,
    manifest: DataFrame,
    header_lines: int = DEFAULT_FORMAT.header_lines,
    prepare: Callable[[DataFrame, str], DataFrame] = lambda lines, table: lines,
) -> Iterator[LandingData]:
    """Yield numbered lines, reading only the files listed in ``manifest``.

    ``files`` holds each file's ``record_count`` and ``empty_volumes``. ``prepare`` may add columns
    to each table's lines. The result is staged in the checkpoint directory until the context exits,
    so each file is read once. Row IDs are consecutive within a split, so numbering needs no sort.
    """
    spark, table_dfs = manifest.sparkSession, []
    for table, names in (
        manifest.groupBy("source_table").agg(F.collect_set("stored_as")).collect()
    ):
        raw_df = spark.read.text(
            [_escape_glob_path(landing, name) for name in names]
        ).selectExpr(
            f"'{table}' AS source_table",
            STORED_NAME_EXPR,
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )
        table_dfs.append(prepare(raw_df, table))
    df = union_all(table_dfs)
    data_cols = [name for name in df.columns if name not in SPLIT_KEY]

    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.temporary_subfolder() as temp_dir:
        df = df.withColumn("row_id", F.monotonically_increasing_id())
        df.write.parquet(f"{checkpoint_dir.path}/{temp_dir}/lines")
        staged = spark.read.schema(df.schema).parquet(
            f"{checkpoint_dir.path}/{temp_dir}/lines"
        )
        splits, count = materialise_and_count(
            _compute_split_offsets(staged, manifest, header_lines)
        )
        lines = (
            staged.join(broadcast_if_small(splits, count), SPLIT_KEY)
            .filter(f"volume_offset IS NULL OR row_id + volume_offset > {header_lines}")
            .selectExpr(
                "file_name",
                "row_id + file_offset AS line_no",
                *FILE_KEY[1:],
                *data_cols,
            )
        )
        file_stats = splits.groupBy(*FILE_KEY).agg(
            F.expr(
                f"greatest(max(last_id + file_offset) - {header_lines}, 0) AS record_count"
            ),
            F.expr(f"count_if(lines IS NULL AND {header_lines} > 0) AS empty_volumes"),
        )
        yield LandingData(lines, file_stats)


@contextmanager
def open_records(
    landing: str, manifest: DataFrame, csv_format: CsvFormat = DEFAULT_FORMAT
) -> Iterator[LandingData]:
    """Yield typed records from the files listed in ``manifest``, parsing each line once.

    ``files`` remains usable after the context exits. It also holds each file's ``bad_records``
    count and the position, ``reason``, ``column_name`` and ``line_text`` of its first bad record.
    """

    def parse(lines: DataFrame, table: str) -> DataFrame:
        bad_line_text = F.expr("if(fault IS NULL, NULL, line_text)")
        return parse_lines(lines, table, csv_format).withColumn(
            "line_text", bad_line_text
        )

    record_no = f"line_no - {csv_format.header_lines}"
    with open_lines(landing, manifest, csv_format.header_lines, parse) as (
        lines,
        file_stats,
    ):
        records = lines.filter(f"{record_no} > 0")
        errors = (
            records.filter("fault.reason IS NOT NULL")
            .groupBy(*FILE_KEY)
            .agg(
                F.count("*").alias("bad_records"),
                F.expr(
                    f"min(struct({record_no} AS first_bad_record, fault.*, line_text)) AS first"
                ),
            )
            .select(*FILE_KEY, "bad_records", "first.*")
        )
        file_report = file_stats.join(errors, FILE_KEY, "left").fillna(
            {"bad_records": 0}
        )
        yield LandingData(records, materialise(file_report))
