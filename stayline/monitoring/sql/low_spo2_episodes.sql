WITH points AS (
    SELECT
        encounter_id, recorded_at,
        min(sp_02) AS spo2,
        count(*) FILTER (min(sp_02) >= 90) OVER in_order AS run,
        lead(recorded_at) OVER in_order AS next_point
    FROM vitals
    WHERE sp_02 BETWEEN 50 AND 100
    GROUP BY encounter_id, recorded_at
    WINDOW in_order AS (PARTITION BY encounter_id ORDER BY recorded_at)
)
SELECT
    encounter_id,
    min(recorded_at) AS started_at,
    max(recorded_at) AS last_low_at,
    count(*) AS points,
    min(spo2) AS lowest_spo2,
    last(next_point ORDER BY recorded_at) AS recovered_at
FROM points
WHERE spo2 < 90
GROUP BY encounter_id, run
