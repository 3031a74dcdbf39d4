WITH
    encounters AS (
        SELECT * FROM (SELECT DISTINCT * FROM ${load_encounters_csv})
        QUALIFY count(*) OVER (PARTITION BY encounter_id) = 1
    ),
    diagnoses AS ${load_diagnoses_csv},
    vitals AS ${load_vitals_csv}
SELECT * FROM ${readmission_mart}
