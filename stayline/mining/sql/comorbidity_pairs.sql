WITH coded AS (
    SELECT encounter_id, diagnosis_code AS code, count(*) OVER (PARTITION BY diagnosis_code) AS n
    FROM diagnoses
    GROUP BY encounter_id, diagnosis_code
)
SELECT
    a.code AS code_a, b.code AS code_b,
    count(*) AS together,
    a.n AS with_a, b.n AS with_b,
    count(*) * (SELECT count(DISTINCT encounter_id) FROM diagnoses) / (a.n * b.n) AS lift
FROM coded a JOIN coded b USING (encounter_id)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
