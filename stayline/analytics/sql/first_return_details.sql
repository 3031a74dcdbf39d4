SELECT
    s.encounter_id, s.patient_key, return_encounter_id,
    r.encounter_type AS return_encounter_type,
    return_admission_date, days_to_readmission, return_count
FROM ${outcomes} s JOIN ${index_cohort} r ON r.encounter_id = s.return_encounter_id
