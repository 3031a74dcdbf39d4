WITH RECURSIVE
    members AS (
        SELECT encounter_id, patient_key FROM encounters
        UNION SELECT encounter_id, patient_key FROM diagnoses
        UNION SELECT encounter_id, patient_key FROM vitals
    ),
    links AS (
        SELECT DISTINCT a.patient_key, b.patient_key AS other
        FROM members a JOIN members b USING (encounter_id)
        WHERE a.patient_key <> b.patient_key
    ),
    reached AS (
        FROM links
        UNION
        SELECT reached.patient_key, links.other
        FROM reached JOIN links ON links.patient_key = reached.other
    )
SELECT
    patient_key,
    min(other) AS cluster_id,
    count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE patient_key = reached.patient_key) AS linked_keys
FROM reached
GROUP BY patient_key
