SELECT
    s.encounter_id, patient_key, admission_date,
    r.encounter_id AS index_encounter_id,
    days_to_return AS days_since_index
FROM ${index_cohort} s JOIN ${returns} r ON return_encounter_id = s.encounter_id
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY delay, r.encounter_id) = 1
