WITH mart AS ${index_cohort},
tests (test_name, failures) AS (
    SELECT 'encounter_id_not_null', count(*) FROM mart WHERE encounter_id IS NULL
    UNION ALL
    SELECT 'patient_key_not_null', count(*) FROM mart WHERE patient_key IS NULL
    UNION ALL
    SELECT 'encounter_id_in_source', count(*)
    FROM mart ANTI JOIN ${encounter_upsert} USING (encounter_id)
)
SELECT *, failures = 0 AS passed FROM tests
