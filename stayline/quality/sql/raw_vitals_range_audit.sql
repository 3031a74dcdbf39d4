WITH readings AS (
    SELECT
        *,
        heart_rate NOT BETWEEN 30 AND 250 AS bad_heart_rate,
        sp_02 NOT BETWEEN 50 AND 100 AS bad_spo2,
        recorded_at BETWEEN end_of_encounter - INTERVAL 24 HOUR AND end_of_encounter AS in_window
    FROM ${stay_ends} JOIN vitals USING (encounter_id)
)
SELECT
    encounter_id,
    count(*) FILTER (bad_heart_rate) AS bad_heart_rates,
    count(*) FILTER (bad_spo2) AS bad_spo2s,
    count(*) FILTER (in_window AND (bad_heart_rate OR bad_spo2)) AS bad_in_window,
    bad_in_window > 0
        AND coalesce(avg(heart_rate) FILTER (in_window) BETWEEN 30 AND 250, true)
        AND coalesce(min(sp_02) FILTER (in_window) BETWEEN 50 AND 100, true) AS hidden
FROM readings
GROUP BY encounter_id
HAVING bad_heart_rates + bad_spo2s > 0
