SELECT
    source_table, encounter_id,
    c.patient_key AS child_patient_key,
    e.patient_key AS encounter_patient_key,
    count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY source_table, encounter_id))::bigint AS total_rows
FROM ${child_rows} c JOIN (SELECT DISTINCT * FROM encounters) e USING (encounter_id)
GROUP BY 1, 2, 3, 4
QUALIFY child_patient_key <> encounter_patient_key
