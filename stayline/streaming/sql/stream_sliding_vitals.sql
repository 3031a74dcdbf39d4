SELECT
    encounter_id,
    time_bucket(INTERVAL 6 HOUR, recorded_at) - to_hours(earlier) AS window_start,
    count(*) AS readings,
    avg(heart_rate) AS avg_heart_rate,
    var_samp(heart_rate) AS var_heart_rate,
    avg(sp_02) AS avg_spo2,
    var_samp(sp_02) AS var_spo2,
    min(sp_02) AS min_spo2
FROM vitals, unnest([0, 6, 12, 18]) starts (earlier)
GROUP BY 1, 2
