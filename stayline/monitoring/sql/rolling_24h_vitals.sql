SELECT
    encounter_id, recorded_at,
    count(*) OVER last_day AS readings,
    avg(heart_rate) OVER last_day AS avg_heart_rate,
    var_samp(heart_rate) OVER last_day AS var_heart_rate,
    avg(sp_02) OVER last_day AS avg_spo2,
    var_samp(sp_02) OVER last_day AS var_spo2,
    min(sp_02) OVER last_day AS min_spo2
FROM vitals
WINDOW last_day AS (PARTITION BY encounter_id ORDER BY recorded_at RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY row_number() OVER (PARTITION BY encounter_id, recorded_at) = 1
