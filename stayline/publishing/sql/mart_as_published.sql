WITH
    known_encounters AS (FROM encounter_updates WHERE received_at <= '2026-01-16'),
    known_diagnoses AS (FROM diagnosis_updates WHERE received_at <= '2026-01-16'),
    known_vitals AS (FROM vital_updates WHERE received_at <= '2026-01-16')
SELECT *, TIMESTAMPTZ '2026-01-16 00:00:00+00' AS _loaded_at
FROM (
    WITH
        encounter_updates AS (FROM known_encounters),
        diagnosis_updates AS (FROM known_diagnoses),
        vital_updates AS (FROM known_vitals)
    SELECT * FROM ${updated_mart_rows}
)
