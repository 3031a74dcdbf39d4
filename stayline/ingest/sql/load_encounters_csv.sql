SELECT
    texts[1] AS encounter_id, texts[2] AS patient_key, texts[3] AS encounter_type,
    texts[4] AS admission_type, times[5] AS admission_date, times[6] AS discharge_date
FROM ${loaded_records}
WHERE source_table = 'encounters'
