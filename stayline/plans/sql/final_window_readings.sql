SELECT
    encounter_id, end_of_encounter, end_source = 'discharge' AS end_is_discharge,
    vital_id, recorded_at, heart_rate, sp_02
FROM ${stay_ends} JOIN vitals USING (encounter_id)
WHERE recorded_at BETWEEN end_of_encounter - INTERVAL 24 HOUR AND end_of_encounter
