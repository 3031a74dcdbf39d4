WITH records (source_table, key_value, record) AS (
    SELECT 'encounters', encounter_id, to_json(encounters) FROM encounters
    UNION ALL
    SELECT 'diagnoses', diagnosis_id, to_json(diagnoses) FROM diagnoses
    UNION ALL
    SELECT 'vitals', vital_id, to_json(vitals) FROM vitals
)
SELECT source_table, key_value, count(*) AS row_count, count(DISTINCT record) AS distinct_rows
FROM records
GROUP BY ALL
HAVING count(*) > 1
