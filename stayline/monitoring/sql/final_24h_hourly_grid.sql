WITH points AS (
    SELECT
        encounter_id, end_of_encounter, recorded_at,
        avg(heart_rate) AS pulse, avg(sp_02) AS oxygen
    FROM ${final_window_readings}
    GROUP BY ALL
),
gridded AS (
    SELECT *, end_of_encounter - to_hours(hours_before_end) AS grid_time
    FROM points, range(25) grid (hours_before_end)
)
SELECT
    encounter_id, hours_before_end, grid_time,
    arg_max(pulse, recorded_at) FILTER (recorded_at <= grid_time AND pulse IS NOT NULL)
        AS heart_rate,
    arg_max(oxygen, recorded_at) FILTER (recorded_at <= grid_time AND oxygen IS NOT NULL)
        AS sp_02
FROM gridded
GROUP BY 1, 2, 3
