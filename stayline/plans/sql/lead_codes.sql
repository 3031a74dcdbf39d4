SELECT encounter_id, first(diagnosis_code ORDER BY diagnosis_seq, diagnosis_code) AS lead_code
FROM diagnoses
GROUP BY encounter_id
