"""Export the mart as gzip CSV partitioned by month, with control totals from the written files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.functions.times import truncate_to_month
from stayline.operators.unions import union_labelled
from stayline.session import run_jobs_concurrently
from stayline.sources.schemas import MART
from stayline.sources.scratch import materialise
from stayline.sources.versions import VersionLog

# Standard CSV: quotes are doubled, whitespace is preserved, and timestamps have microseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ExportMismatchError(RuntimeError):
    """Raised when the rows read back from an export do not match the mart."""


def current_export_path(spark: SparkSession, target_dir: str) -> str:
    """Return the path of the latest verified export, which contains ``months`` and ``manifest``."""
    return f"{target_dir}/{VersionLog(spark, target_dir).current()['folder']}"


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export using the mart schema plus the ``admission_month`` partition column."""
    # Null is written as an unquoted empty field and an empty string as "". The reader only
    # distinguishes them when nullValue is something else, so use a sentinel that no file contains.
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=True
    )
    schema = StructType([*MART]).add("admission_month", "date")
    return reader.csv(f"{folder}/months", schema, mode="FAILFAST")


def _control_totals(exported: DataFrame) -> DataFrame:
    return exported.groupBy("admission_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("patient_key").alias("patients"),
        F.count_if("is_readmitted").alias("readmitted"),
        F.count_if(F.isnull("discharge_date")).alias("open_stays"),
        F.count_if(F.isnull("avg_heart_rate_final_24h")).alias("without_heart_rate"),
        F.sum("dx_count").alias("dx_total"),
    )


def export_by_month(mart: DataFrame, target_dir: str) -> DataFrame:
    """Export the mart, verify every row, and return the manifest stored alongside the files.

    ``current_export_path`` points to the new export only after it has been verified.
    """
    spark = mart.sparkSession
    version_log = VersionLog(spark, target_dir)
    previous_version = version_log.latest()
    folder_name = version_log.new_folder()
    folder = f"{target_dir}/{folder_name}"

    mart_rows = materialise(
        mart.withColumn("admission_month", truncate_to_month("admission_date"))
    )
    writer = mart_rows.hint("rebalance", "admission_month").write.partitionBy(
        "admission_month"
    )
    writer.options(**CSV_OPTIONS).csv(f"{folder}/months", compression="gzip")

    exported = read_export(spark, folder)
    signed_rows = union_labelled("sign", {1: mart_rows, -1: exported}, "int")
    count_diffs = signed_rows.groupBy(*mart_rows.columns).agg(
        F.sum("sign").alias("surplus")
    )
    manifest = _control_totals(exported)
    mismatch_count, _ = run_jobs_concurrently(
        spark,
        count_diffs.filter("surplus <> 0").count,
        lambda: manifest.write.csv(f"{folder}/manifest", header=True),
    )
    if mismatch_count:
        raise ExportMismatchError(
            f"{mismatch_count} rows differ between the mart and {folder}"
        )

    version_log.publish(previous_version, folder=folder_name)
    return spark.read.csv(f"{folder}/manifest", manifest.schema, header=True)
