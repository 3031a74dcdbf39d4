SELECT
    'stg_encounters' AS view_name,
    count(*) AS row_count,
    count(DISTINCT encounter_id) AS encounter_count
FROM encounters
UNION ALL
SELECT 'stg_diagnoses', count(*), count(DISTINCT encounter_id) FROM diagnoses
UNION ALL
SELECT 'stg_vitals', count(*), count(DISTINCT encounter_id) FROM vitals
UNION ALL
SELECT 'int_index_encounters', count(*), count(DISTINCT encounter_id) FROM ${index_cohort}
UNION ALL
SELECT 'int_dx_counts', count(*), count(DISTINCT encounter_id) FROM ${diagnosis_summary}
UNION ALL
SELECT 'int_vitals_24h_agg', count(*), count(DISTINCT encounter_id) FROM ${final_24h_vitals}
UNION ALL
SELECT 'int_readmission_flags', count(*), count(DISTINCT encounter_id) FROM ${readmission_flags}
