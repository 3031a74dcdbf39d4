"""Explicit schema definitions. This library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


ENCOUNTERS = StructType(
    [
        _required_field("encounter_id", StringType()),
        _required_field("patient_key", StringType()),
        _required_field("encounter_type", StringType()),
        _required_field("admission_type", StringType()),
        _required_field("admission_date", TimestampNTZType()),
        StructField("discharge_date", TimestampNTZType()),
    ]
)

DIAGNOSES = StructType(
    [
        _required_field("diagnosis_id", StringType()),
        _required_field("encounter_id", StringType()),
        _required_field("patient_key", StringType()),
        _required_field("diagnosis_code", StringType()),
        _required_field("diagnosis_seq", LongType()),
        _required_field("diagnosis_date", TimestampNTZType()),
    ]
)

# The source names oxygen saturation sp_02 (with a zero); derived columns use spo2.
VITALS = StructType(
    [
        _required_field("vital_id", StringType()),
        _required_field("encounter_id", StringType()),
        _required_field("patient_key", StringType()),
        _required_field("recorded_at", TimestampNTZType()),
        StructField("heart_rate", LongType()),
        StructField("sp_02", LongType()),
    ]
)

SOURCES = {"encounters": ENCOUNTERS, "diagnoses": DIAGNOSES, "vitals": VITALS}

# The primary key of each source table. Uniqueness is not enforced.
RECORD_IDS = {
    "encounters": "encounter_id",
    "diagnoses": "diagnosis_id",
    "vitals": "vital_id",
}

# The update feed of each source table.
FEED_NAMES = {
    "encounters": "encounter_updates",
    "diagnoses": "diagnosis_updates",
    "vitals": "vital_updates",
}

# Each feed message consists of this CDC envelope followed by the full record.
ENVELOPE = StructType(
    [
        _required_field("update_id", LongType()),
        _required_field("received_at", TimestampNTZType()),
        _required_field("is_deleted", BooleanType()),
    ]
)

# Raw CSV files, one row per line. Line 1 of each file is its header.
CSV_LINES = StructType(
    [
        _required_field("file_name", StringType()),
        _required_field("line_no", LongType()),
        _required_field("source_table", StringType()),
        StructField("load_no", LongType()),
        _required_field("line_text", StringType()),
    ]
)

INPUTS = {
    **SOURCES,
    **{
        feed: StructType([*ENVELOPE, *SOURCES[table]])
        for table, feed in FEED_NAMES.items()
    },
    "csv_lines": CSV_LINES,
}

MART = StructType(
    [
        _required_field("patient_key", StringType()),
        _required_field("encounter_id", StringType()),
        _required_field("admission_date", TimestampNTZType()),
        StructField("discharge_date", TimestampNTZType()),
        _required_field("admission_type", StringType()),
        _required_field("dx_count", LongType()),
        StructField("avg_heart_rate_final_24h", DoubleType()),
        StructField("var_heart_rate_final_24h", DoubleType()),
        StructField("avg_spo2_final_24h", DoubleType()),
        StructField("var_spo2_final_24h", DoubleType()),
        StructField("min_spo2_final_24h", LongType()),
        _required_field("is_readmitted", BooleanType()),
        StructField("days_to_readmission", LongType()),
        _required_field("_loaded_at", TimestampType()),
    ]
)

# The mart's numeric feature columns, and the subset that excludes variances.
FEATURES = ("dx_count", *(name for name in MART.names if name.endswith("_final_24h")))
LEVEL_FEATURES = tuple(name for name in FEATURES if not name.startswith("var_"))
