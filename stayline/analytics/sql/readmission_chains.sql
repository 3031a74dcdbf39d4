WITH RECURSIVE
    stays AS ${outcomes},
    links (a, b) AS (
        SELECT encounter_id, return_encounter_id FROM stays WHERE is_readmitted
        UNION ALL
        SELECT return_encounter_id, encounter_id FROM stays WHERE is_readmitted
    ),
    reached (encounter_id, other) AS (
        SELECT encounter_id, encounter_id FROM stays
        UNION
        SELECT encounter_id, b FROM reached JOIN links ON a = other
    )
SELECT
    s.encounter_id, s.patient_key,
    first(o.encounter_id ORDER BY o.admission_date, o.encounter_id) AS chain_id,
    count(*) FILTER (
        (o.admission_date, o.encounter_id) <= (s.admission_date, s.encounter_id)
    ) AS position,
    count(*) AS chain_size
FROM stays s JOIN reached USING (encounter_id) JOIN stays o ON o.encounter_id = other
GROUP BY s.encounter_id, s.patient_key
