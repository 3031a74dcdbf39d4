SELECT
    encounter_id,
    coalesce(discharge_date, max(recorded_at)) AS end_of_encounter,
    CASE
        WHEN discharge_date IS NOT NULL THEN 'discharge'
        WHEN count(recorded_at) > 0 THEN 'last_reading'
        ELSE 'unknown'
    END AS end_source
FROM ${index_cohort} LEFT JOIN vitals USING (encounter_id)
GROUP BY encounter_id, discharge_date
