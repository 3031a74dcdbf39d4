SELECT
    texts[1] AS diagnosis_id, texts[2] AS encounter_id, texts[3] AS patient_key,
    texts[4] AS diagnosis_code, numbers[5] AS diagnosis_seq, times[6] AS diagnosis_date
FROM ${loaded_records}
WHERE source_table = 'diagnoses'
