SELECT
    encounter_id,
    avg(heart_rate) AS avg_heart_rate_final_24h,
    var_samp(heart_rate) AS var_heart_rate_final_24h,
    avg(sp_02) AS avg_spo2_final_24h,
    var_samp(sp_02) AS var_spo2_final_24h,
    min(sp_02) AS min_spo2_final_24h
FROM ${final_window_readings}
GROUP BY encounter_id
