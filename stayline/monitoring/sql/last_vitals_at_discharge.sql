SELECT
    s.encounter_id, discharge_date,
    first(heart_rate ORDER BY recorded_at DESC, heart_rate DESC) FILTER (heart_rate IS NOT NULL)
        AS last_heart_rate,
    max(recorded_at) FILTER (heart_rate IS NOT NULL) AS heart_rate_at,
    first(sp_02 ORDER BY recorded_at DESC, sp_02) FILTER (sp_02 IS NOT NULL) AS last_spo2,
    max(recorded_at) FILTER (sp_02 IS NOT NULL) AS spo2_at
FROM ${index_cohort} s
LEFT JOIN vitals v ON v.encounter_id = s.encounter_id AND recorded_at <= discharge_date
WHERE discharge_date IS NOT NULL
GROUP BY ALL
