"""The mart's staging and intermediate steps, as catalog views that any session can query.

The catalog stores views as SQL text, so the steps are written in SQL here. They handle key skew
like the DataFrame versions, and resolve their sources again on every query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.sql import interval_literal, parquet_relation, text_literal
from stayline.operators.unions import union_all
from stayline.plans.vitals import VITALS_STATISTICS
from stayline.rules import DEFAULT_RULES, Rules
from stayline.sources.files import Folder
from stayline.sources.inputs import input_path
from stayline.sources.schemas import ENCOUNTERS, SOURCES
from stayline.sources.tables import Warehouse

# Ids with conflicting records are excluded, as they are from the mart.
INDEX_ENCOUNTERS_SQL = """
    WITH versions AS (
        SELECT encounter_id, min(struct({details})) AS lowest, max(struct({details})) AS highest
        FROM {namespace}.stg_encounters
        GROUP BY encounter_id)
    SELECT encounter_id, lowest.* FROM versions
    WHERE lowest = highest AND NOT array_contains(array({excluded}), lowest.admission_type)"""

DIAGNOSIS_COUNTS_SQL = """
    WITH copies AS (
        SELECT encounter_id, diagnosis_code AS code, count(*) AS copies
        FROM {namespace}.stg_diagnoses
        GROUP BY encounter_id, diagnosis_code)
    SELECT encounter_id, sum(copies) AS dx_count,
        flatten(transform(
            sort_array(collect_list(struct(code, copies))), c -> array_repeat(c.code, int(c.copies))
        )) AS diagnosis_codes
    FROM copies
    GROUP BY encounter_id"""

FINAL_VITALS_SQL = """
    WITH latest AS (
        SELECT encounter_id, max(recorded_at) AS last_reading
        FROM {namespace}.stg_vitals
        GROUP BY encounter_id),
    ends AS (
        SELECT encounter_id AS stay_id, coalesce(discharge_date, last_reading) AS ends_at
        FROM {namespace}.int_index_encounters LEFT JOIN latest USING (encounter_id)),
    last_days AS (
        SELECT *, explode(sequence(date(ends_at - {lookback}), date(ends_at))) AS day FROM ends)
    SELECT encounter_id, {statistics}
    FROM {namespace}.stg_vitals JOIN last_days ON encounter_id = stay_id AND date(recorded_at) = day
    WHERE recorded_at BETWEEN ends_at - {lookback} AND ends_at
    GROUP BY encounter_id"""

# The track-based search described in ``plans.returns``, with each track partitioned by day.
READMISSION_FLAGS_SQL = """
    WITH stays AS (
        SELECT *, coalesce(discharge_date, admission_date) AS anchor
        FROM {namespace}.int_index_encounters),
    code_sets AS (
        SELECT encounter_id, collect_set(diagnosis_code) AS codes
        FROM {namespace}.stg_diagnoses
        GROUP BY encounter_id),
    tracks AS (
        SELECT *, explode(array_append(coalesce(codes, array()), NULL)) AS track
        FROM stays LEFT JOIN code_sets USING (encounter_id)),
    events AS (
        SELECT patient_key, track, encounter_id, stack(2, admission_date, false, anchor, true)
                AS (moment, is_search),
            (track IS NULL) = (discharge_date IS NOT NULL) AS seeks_here, anchor
        FROM tracks),
    timeline AS (
        SELECT *, date(moment) AS day, if(is_search, NULL, struct(moment, encounter_id)) AS listing
        FROM events
        WHERE seeks_here OR NOT is_search),
    days AS (
        SELECT patient_key, track, day, min(min(listing)) OVER (
            PARTITION BY patient_key, track ORDER BY day DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS on_later_day
        FROM timeline
        GROUP BY patient_key, track, day),
    searched AS (
        SELECT here.*, coalesce(min(listing) OVER (
            PARTITION BY here.patient_key, here.track, here.day
            ORDER BY moment DESC, is_search DESC, encounter_id DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), on_later_day) AS found
        FROM timeline AS here JOIN days
            ON here.patient_key = days.patient_key AND here.track <=> days.track
                AND here.day = days.day),
    first_returns AS (
        SELECT encounter_id, min(bigint(datediff(found.moment, anchor))) AS days_to_readmission
        FROM searched
        WHERE seeks_here AND (is_search OR anchor < moment)
            AND found.encounter_id <> encounter_id AND found.moment <= anchor + {horizon}
        GROUP BY encounter_id)
    SELECT encounter_id, days_to_readmission IS NOT NULL AS is_readmitted, days_to_readmission
    FROM stays LEFT JOIN first_returns USING (encounter_id)"""

MODEL_VIEWS = {
    "int_index_encounters": INDEX_ENCOUNTERS_SQL,
    "int_dx_counts": DIAGNOSIS_COUNTS_SQL,
    "int_vitals_24h_agg": FINAL_VITALS_SQL,
    "int_readmission_flags": READMISSION_FLAGS_SQL,
}
VIEW_NAMES = (*(f"stg_{name}" for name in SOURCES), *MODEL_VIEWS)


def _build_view_definitions(
    namespace: str, relations: Mapping[str, str], rules: Rules
) -> dict[str, str]:
    template_params = {
        "namespace": f"`{namespace}`",
        "details": ", ".join(ENCOUNTERS.names[1:]),
        "excluded": ", ".join(map(text_literal, rules.excluded_types)),
        "lookback": interval_literal(rules.lookback),
        "horizon": interval_literal(rules.horizon),
        "statistics": ", ".join(
            f"{sql} AS {name}_final_24h" for name, sql in VITALS_STATISTICS.items()
        ),
    }
    staging_views = {
        f"stg_{name}": f"SELECT {', '.join(schema.names)} FROM {relations[name]}"
        for name, schema in SOURCES.items()
    }
    return staging_views | {
        name: sql.format(**template_params) for name, sql in MODEL_VIEWS.items()
    }


def deploy_views(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES, data_dir: str | None = None
) -> None:
    """Create or replace the staging and intermediate views in the warehouse's namespace.

    The views read the warehouse's source tables, which are created empty if missing, and reflect
    later loads. If ``data_dir`` is given, they read its tables instead. They are not materialised.
    """
    spark = warehouse.spark
    namespace = warehouse.namespace
    if namespace is None:
        raise ValueError("Views need a warehouse with a namespace")
    relations = {}
    for name, schema in SOURCES.items():
        if data_dir is None:
            warehouse.table(name).create(schema)
            relations[name] = f"`{namespace}`.{name}"
        else:
            relations[name] = parquet_relation(
                Folder(spark, input_path(data_dir, name)).uri()
            )
    for name, query in _build_view_definitions(namespace, relations, rules).items():
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.{name} AS {query}")


def view_sizes(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the row count and distinct encounter count of each view."""
    return union_all(
        spark.table(f"`{namespace}`.{name}").agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("encounter_id").alias("encounter_count"),
        )
        for name in VIEW_NAMES
    )
