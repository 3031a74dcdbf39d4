-- Every pair of neighbouring stays; the search returns one of each stay's pairs.
WITH coded AS (
    SELECT
        encounter_id, s.patient_key, diagnosis_code,
        count(*) OVER (PARTITION BY encounter_id) AS n
    FROM ${index_cohort} s JOIN diagnoses USING (encounter_id)
    GROUP BY encounter_id, s.patient_key, diagnosis_code
    QUALIFY n >= 3
)
SELECT
    a.encounter_id,
    b.encounter_id AS neighbour_encounter_id,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM coded a JOIN coded b USING (diagnosis_code)
WHERE a.patient_key <> b.patient_key
GROUP BY a.encounter_id, b.encounter_id, a.n, b.n
HAVING similarity >= 0.5
