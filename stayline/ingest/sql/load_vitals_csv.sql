SELECT
    texts[1] AS vital_id, texts[2] AS encounter_id, texts[3] AS patient_key,
    times[4] AS recorded_at, numbers[5] AS heart_rate, numbers[6] AS sp_02
FROM ${loaded_records}
WHERE source_table = 'vitals'
