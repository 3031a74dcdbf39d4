SELECT 'diagnoses' AS source_table, diagnosis_id AS record_id, encounter_id, patient_key
FROM diagnoses
UNION ALL
SELECT 'vitals', vital_id, encounter_id, patient_key FROM vitals
