SELECT
    encounter_id, patient_key, avg_heart_rate_final_24h, min_spo2_final_24h,
    coalesce(avg_heart_rate_final_24h NOT BETWEEN 30 AND 250, false) AS bad_heart_rate,
    coalesce(min_spo2_final_24h NOT BETWEEN 50 AND 100, false) AS bad_spo2
FROM ${mart_rows}
WHERE bad_heart_rate OR bad_spo2
