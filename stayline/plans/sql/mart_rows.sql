-- The mart without its build time.
SELECT
    patient_key, encounter_id, admission_date, discharge_date, admission_type, dx_count,
    v.* EXCLUDE (encounter_id),
    is_readmitted, days_to_readmission
FROM ${outcomes} LEFT JOIN ${final_24h_vitals} v USING (encounter_id)
