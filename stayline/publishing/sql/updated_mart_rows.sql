-- The mart, without its build time, once the sources have taken all their updates.
WITH
    new_encounters AS (SELECT * EXCLUDE (last_update_id) FROM ${encounter_upsert}),
    new_diagnoses AS ${updated_diagnoses},
    new_vitals AS ${vitals_upsert}
SELECT * FROM (
    WITH
        encounters AS (FROM new_encounters),
        diagnoses AS (FROM new_diagnoses),
        vitals AS (FROM new_vitals)
    SELECT * FROM ${mart_rows}
)
