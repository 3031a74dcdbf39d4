SELECT
    encounter_id,
    count(*) AS records,
    count(DISTINCT loaded) AS versions,
    if(versions = 1, 'merged', 'excluded') AS action,
    [name FOR name IN [
        if(count(DISTINCT patient_key) > 1, 'patient_key', NULL),
        if(count(DISTINCT encounter_type) > 1, 'encounter_type', NULL),
        if(count(DISTINCT admission_type) > 1, 'admission_type', NULL),
        if(count(DISTINCT admission_date) > 1, 'admission_date', NULL),
        if(count(DISTINCT [discharge_date]) > 1, 'discharge_date', NULL)
    ] IF name IS NOT NULL] AS differing_columns,
    (versions = 1 AND min(admission_type) <> 'Elective')::bigint AS mart_rows
FROM ${load_encounters_csv} loaded
GROUP BY encounter_id
HAVING records > 1
