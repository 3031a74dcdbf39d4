WITH stays AS (FROM ${encounter_upsert} WHERE admission_type <> 'Elective')
SELECT encounter_id, patient_key, discharge_date, discharge_date + INTERVAL 720 HOUR AS watch_until
FROM stays s
WHERE discharge_date <= '2026-02-01' AND watch_until > '2026-02-01' AND NOT EXISTS (
    FROM stays
    WHERE patient_key = s.patient_key AND encounter_id <> s.encounter_id
        AND admission_date > s.discharge_date AND admission_date <= '2026-02-01'
)
