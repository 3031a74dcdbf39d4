-- Every stay with every other encounter of its patient in the 90 days after its anchor.
WITH visits AS (
    SELECT
        e.*,
        coalesce(discharge_date, admission_date) AS anchor,
        coalesce(list(DISTINCT diagnosis_code) FILTER (diagnosis_code IS NOT NULL), []) AS codes,
        coalesce(list(DISTINCT diagnosis_code) FILTER (diagnosis_seq = 1), []) AS primary_codes
    FROM encounters e LEFT JOIN diagnoses USING (encounter_id)
    GROUP BY ALL
)
SELECT
    s.encounter_id,
    s.discharge_date IS NULL AS is_open,
    r.encounter_id AS return_encounter_id,
    r.admission_date AS return_admission_date,
    r.admission_type <> 'Elective' AS return_is_stay,
    r.admission_date - s.anchor AS delay,
    date_diff('day', s.anchor, r.admission_date) AS days_to_return,
    len(list_intersect(s.codes, r.codes)) AS shared_codes,
    len(list_intersect(s.primary_codes, r.primary_codes)) AS shared_primary_codes
FROM visits s JOIN visits r USING (patient_key)
WHERE s.admission_type <> 'Elective'
    AND r.encounter_id <> s.encounter_id
    AND r.admission_date > s.anchor
    AND r.admission_date <= s.anchor + INTERVAL 90 DAY
