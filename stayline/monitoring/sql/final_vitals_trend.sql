-- Slopes come from exact integer sums over t, the microseconds before the stay's end.
WITH readings AS (
    SELECT
        encounter_id, measure, value,
        date_diff('microsecond', end_of_encounter, recorded_at)::hugeint AS t,
        recorded_at BETWEEN admission_date AND admission_date + INTERVAL 24 HOUR AS in_first,
        recorded_at >= end_of_encounter - INTERVAL 24 HOUR AS in_final
    FROM vitals UNPIVOT (value FOR measure IN (heart_rate, sp_02))
    JOIN ${index_cohort} USING (encounter_id)
    JOIN ${stay_ends} USING (encounter_id)
    WHERE t <= 0
),
first_windows AS (
    SELECT encounter_id, measure, avg(value) AS first_mean FROM readings WHERE in_first GROUP BY ALL
),
final_windows AS (
    SELECT
        encounter_id, measure,
        avg(value) AS final_mean,
        (count(*) * sum(t * value) - sum(t) * sum(value))
            / nullif(count(*) * sum(t * t) - sum(t) * sum(t), 0) * 3.6e9 AS slope
    FROM readings
    WHERE in_final
    GROUP BY ALL
)
SELECT
    encounter_id,
    max(slope) FILTER (measure = 'heart_rate') AS heart_rate_slope,
    max(slope) FILTER (measure = 'sp_02') AS spo2_slope,
    max(final_mean - first_mean) FILTER (measure = 'heart_rate') AS heart_rate_change,
    max(final_mean - first_mean) FILTER (measure = 'sp_02') AS spo2_change
FROM ${index_cohort}
LEFT JOIN final_windows USING (encounter_id)
LEFT JOIN first_windows USING (encounter_id, measure)
GROUP BY encounter_id
