"""Restore delivered files from the ``csv_lines`` archive, which stores one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.ingest.landing import MANIFEST
from stayline.session import run_concurrently
from stayline.sources.files import Folder
from stayline.sources.scratch import materialise, new_scratch_folder

LINES_PER_FILE = 2_000_000
VOLUME_KEY = ["file_name", "source_table", "load_no", "volume"]

# Derive a recognisable, unique and filesystem-safe name from any archived file name.
STORED_AS_EXPR = f"""concat(
    regexp_extract(file_name, '[A-Za-z0-9][A-Za-z0-9_-]{{0,79}}', 0),
    '-', hex(xxhash64({", ".join(VOLUME_KEY)})),
    if(endswith(file_name, '.gz'), '.csv.gz', '.csv')) AS stored_as"""


def _write_files(lines: DataFrame, landing: Folder, codec: str) -> None:
    """Write the files that use ``codec``, each in one task, and move them to the landing folder."""
    writer = (
        lines.filter(F.col("file_name").endswith(".gz") == (codec == "gzip"))
        .selectExpr(STORED_AS_EXPR, "line_no", "line_text")
        .repartition("stored_as")
        .sortWithinPartitions("stored_as", "line_no")
        .drop("line_no")
        .write.partitionBy("stored_as")
        .option("maxRecordsPerFile", 0)
    )
    with landing.temporary_subfolder() as temp_dir:
        writer.text(f"{landing.path}/{temp_dir}/files", compression=codec)

        def move_to_landing(partition_dir: str) -> None:
            (part,) = landing.names(f"{temp_dir}/files/{partition_dir}")
            landing.move(
                f"{temp_dir}/files/{partition_dir}/{part}",
                partition_dir.partition("=")[2],
            )

        run_concurrently(
            lines.sparkSession, move_to_landing, landing.names(f"{temp_dir}/files")
        )


def restore_landing(
    lines: DataFrame, lines_per_file: int | None = LINES_PER_FILE, header_lines: int = 1
) -> str:
    """Write archived lines and a manifest to a new landing folder, and return its path.

    Files whose names end in .gz are gzip-compressed. To keep any one task from writing a huge file,
    files are split into volumes of ``lines_per_file``, each with a header. None disables splitting.
    """
    spark = lines.sparkSession
    landing = Folder(spark, new_scratch_folder(spark))
    volume = (
        F.expr(f"(line_no - 1) div {lines_per_file}") if lines_per_file else F.lit(0)
    )
    lines = lines.withColumn("volume", volume)
    header_agg = F.expr(
        f"collect_list((line_no, line_text)) FILTER (WHERE line_no <= {header_lines})"
    )
    volumes = materialise(lines.groupBy(*VOLUME_KEY).agg(header_agg.alias("own")))
    headers = (
        volumes.withColumn("line_no", F.explode(F.lit([*range(1, header_lines + 1)])))
        .withColumn(
            "line_text", F.expr("coalesce(map_from_entries(own)[line_no], 'header')")
        )
        .drop("own")
    )

    contents = lines.filter(F.col("line_no") > header_lines).unionByName(headers)
    run_concurrently(
        spark, lambda codec: _write_files(contents, landing, codec), ["none", "gzip"]
    )
    entries = volumes.filter("load_no IS NOT NULL").selectExpr(
        *VOLUME_KEY, STORED_AS_EXPR
    )
    entries.write.json(f"{landing.path}/{MANIFEST}")
    return landing.path
