WITH stays AS ${index_cohort}
SELECT
    s.encounter_id,
    count(DISTINCT e.encounter_id) FILTER (e.admission_date >= s.admission_date - INTERVAL 30 DAY)
        AS prior_30d,
    count(DISTINCT e.encounter_id) FILTER (e.admission_date >= s.admission_date - INTERVAL 180 DAY)
        AS prior_180d,
    count(DISTINCT e.encounter_id) FILTER (e.admission_date >= s.admission_date - INTERVAL 365 DAY)
        AS prior_365d,
    date_diff(
        'day', max(e.discharge_date) FILTER (e.discharge_date <= s.admission_date), s.admission_date
    ) AS days_since_discharge,
    count(DISTINCT diagnosis_code) AS prior_codes
FROM stays s
LEFT JOIN stays e ON e.patient_key = s.patient_key AND e.admission_date < s.admission_date
LEFT JOIN diagnoses d ON d.encounter_id = e.encounter_id
GROUP BY s.encounter_id, s.admission_date
