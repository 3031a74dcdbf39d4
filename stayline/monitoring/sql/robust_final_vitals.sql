WITH usable AS (
    SELECT
        encounter_id,
        if(heart_rate BETWEEN 30 AND 250, heart_rate::double, NULL) AS heart_rate,
        if(sp_02 BETWEEN 50 AND 100, sp_02::double, NULL) AS spo2
    FROM ${stay_ends} JOIN (SELECT DISTINCT * FROM vitals) USING (encounter_id)
    WHERE recorded_at BETWEEN end_of_encounter - INTERVAL 24 HOUR AND end_of_encounter
)
SELECT
    encounter_id,
    count(heart_rate) AS heart_rate_values,
    median(heart_rate) AS median_heart_rate,
    mad(heart_rate) AS mad_heart_rate,
    count(spo2) AS spo2_values,
    median(spo2) AS median_spo2,
    mad(spo2) AS mad_spo2
FROM ${index_cohort} LEFT JOIN usable USING (encounter_id)
GROUP BY encounter_id
