SELECT
    encounter_id,
    lookback_hours::bigint AS lookback_hours,
    count(*) AS readings,
    avg(heart_rate) AS avg_heart_rate,
    var_samp(heart_rate) AS var_heart_rate,
    avg(sp_02) AS avg_spo2,
    var_samp(sp_02) AS var_spo2,
    min(sp_02) AS min_spo2
FROM ${stay_ends} JOIN vitals USING (encounter_id), unnest([6, 12, 24, 48, 72]) l (lookback_hours)
WHERE recorded_at BETWEEN end_of_encounter - to_hours(lookback_hours) AND end_of_encounter
GROUP BY 1, 2
