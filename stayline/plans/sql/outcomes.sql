-- Every stay with its anchor, its number of diagnoses and its first return.
SELECT
    s.*,
    coalesce(discharge_date, admission_date) AS anchor,
    coalesce(dx_count, 0) AS dx_count,
    return_encounter_id IS NOT NULL AS is_readmitted,
    days_to_return AS days_to_readmission,
    return_encounter_id,
    return_admission_date,
    count(return_encounter_id) OVER (PARTITION BY encounter_id) AS return_count
FROM ${index_cohort} s
LEFT JOIN ${diagnosis_summary} USING (encounter_id)
LEFT JOIN ${returns} USING (encounter_id)
QUALIFY row_number() OVER (
    PARTITION BY encounter_id ORDER BY return_admission_date, return_encounter_id
) = 1
