WITH spaced AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY encounter_id ORDER BY recorded_at)
        AS gap
    FROM vitals
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 8 HOUR) OVER (
        PARTITION BY encounter_id ORDER BY recorded_at
    ) AS session_no
    FROM spaced
)
SELECT
    encounter_id,
    min(recorded_at) AS session_start,
    max(recorded_at) AS session_end,
    count(*) AS readings,
    max(heart_rate) AS max_heart_rate,
    min(sp_02) AS min_spo2
FROM numbered
GROUP BY encounter_id, session_no
