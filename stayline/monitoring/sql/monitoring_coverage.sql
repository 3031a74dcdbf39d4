WITH points AS (
    SELECT DISTINCT s.encounter_id, admission_date, discharge_date, recorded_at
    FROM ${index_cohort} s
    LEFT JOIN vitals v
        ON v.encounter_id = s.encounter_id
        AND recorded_at BETWEEN admission_date AND discharge_date
        AND coalesce(heart_rate, sp_02) IS NOT NULL
    WHERE discharge_date > admission_date
),
gaps AS (
    SELECT *, date_diff(
        'microsecond',
        lag(recorded_at, 1, admission_date) OVER (PARTITION BY encounter_id ORDER BY recorded_at),
        coalesce(recorded_at, discharge_date)
    ) / 3.6e9 AS gap,
    date_diff('microsecond', recorded_at, discharge_date) / 3.6e9 AS to_discharge
    FROM points
)
SELECT
    encounter_id,
    count(recorded_at) AS points,
    count(*) FILTER (to_discharge <= 24) AS final_points,
    greatest(max(gap), min(to_discharge)) AS longest_gap_hours,
    min(to_discharge) AS silent_hours
FROM gaps
GROUP BY encounter_id
