WITH
    stays AS ${outcomes},
    cases AS (FROM stays WHERE is_readmitted),
    controls AS (FROM stays ANTI JOIN cases USING (patient_key))
SELECT
    cases.encounter_id AS case_encounter_id,
    controls.encounter_id AS control_encounter_id,
    abs(date_diff('microsecond', cases.admission_date, controls.admission_date)) / 3.6e9
        AS hours_apart
FROM cases LEFT JOIN controls USING (admission_type, encounter_type, dx_count)
QUALIFY row_number() OVER (
    PARTITION BY case_encounter_id ORDER BY hours_apart, control_encounter_id
) = 1
