WITH stays AS ${outcomes},
readings AS (
    SELECT encounter_id,
        recorded_at BETWEEN end_of_encounter - INTERVAL 24 HOUR AND end_of_encounter AS inside
    FROM ${stay_ends} JOIN vitals USING (encounter_id)
),
shown (scenario_no, encounter_id) AS (
    SELECT 1, encounter_id FROM stays WHERE discharge_date IS NOT NULL AND is_readmitted
    UNION
    SELECT 2, s.encounter_id FROM stays s JOIN stays r USING (patient_key)
    WHERE NOT s.is_readmitted AND r.encounter_id <> s.encounter_id
        AND r.admission_date > s.anchor + INTERVAL 720 HOUR
    UNION
    SELECT 3, encounter_id FROM stays WHERE discharge_date IS NULL AND is_readmitted
    UNION
    SELECT 4, encounter_id FROM stays JOIN ${later_visits} USING (encounter_id)
    WHERE is_open AND NOT is_readmitted AND return_is_stay AND delay <= INTERVAL 720 HOUR
    UNION
    SELECT 5, encounter_id FROM encounters WHERE admission_type = 'Elective'
    UNION
    SELECT 6, encounter_id FROM stays WHERE return_count > 1
    UNION
    SELECT 7, encounter_id FROM stays JOIN diagnoses USING (encounter_id)
    GROUP BY encounter_id HAVING count(DISTINCT diagnosis_code) > 1
    UNION
    SELECT 8, encounter_id FROM readings GROUP BY encounter_id HAVING count(DISTINCT inside) = 2
    UNION
    SELECT 9, encounter_id FROM stays ANTI JOIN vitals USING (encounter_id)
    WHERE discharge_date IS NULL
)
SELECT scenarios.scenario_no, count(encounter_id) AS encounters,
    min(encounter_id) AS example_encounter_id, count(encounter_id) > 0 AS covered
FROM range(1, 10) scenarios (scenario_no) LEFT JOIN shown USING (scenario_no)
GROUP BY ALL
