-- Ids are prefixed with the snapshot date, so that one mart holds all snapshots side by side.
WITH
    cuts (cut) AS (VALUES (DATE '2025-04-01'), (DATE '2025-07-01'), (DATE '2025-10-01')),
    seen_encounters AS (
        SELECT encounters.* REPLACE (
            cut || encounter_id AS encounter_id,
            cut || patient_key AS patient_key,
            if(discharge_date < cut, discharge_date, NULL) AS discharge_date
        )
        FROM encounters JOIN cuts ON admission_date < cut
    ),
    seen_diagnoses AS (
        SELECT diagnoses.* REPLACE (cut || encounter_id AS encounter_id)
        FROM diagnoses JOIN cuts ON diagnosis_date < cut
    ),
    seen_vitals AS (
        SELECT vitals.* REPLACE (cut || encounter_id AS encounter_id)
        FROM vitals JOIN cuts ON recorded_at < cut
    )
SELECT
    encounter_id[:10]::date AS snapshot_date,
    * REPLACE (patient_key[11:] AS patient_key, encounter_id[11:] AS encounter_id)
FROM (
    WITH
        encounters AS (FROM seen_encounters),
        diagnoses AS (FROM seen_diagnoses),
        vitals AS (FROM seen_vitals)
    SELECT * FROM ${mart_rows}
)
