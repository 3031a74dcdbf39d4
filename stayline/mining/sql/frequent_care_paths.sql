WITH RECURSIVE
    stays AS ${index_cohort},
    visits AS (
        SELECT patient_key, admission_date, lead_code[:3] AS category
        FROM stays JOIN ${lead_codes} USING (encounter_id)
    ),
    followed (patient_key, path, ends_at) AS (
        SELECT patient_key, [category], admission_date FROM visits
        UNION
        SELECT patient_key, list_append(path, category), admission_date
        FROM followed JOIN visits USING (patient_key)
        WHERE admission_date > ends_at AND len(path) < 4
    )
SELECT path, count(DISTINCT patient_key) AS patients
FROM followed
WHERE len(path) >= 2
GROUP BY path
HAVING patients >= (SELECT greatest(2, count(DISTINCT patient_key) / 2000) FROM stays)
