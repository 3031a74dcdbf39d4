SELECT encounter_id, count(*) AS dx_count, list_sort(list(diagnosis_code)) AS diagnosis_codes
FROM diagnoses
GROUP BY encounter_id
