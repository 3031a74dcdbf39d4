WITH visits AS (SELECT DISTINCT * FROM encounters),
faults AS (
    SELECT
        encounter_id,
        coalesce(discharge_date < admission_date, false) AS ends_before_start,
        (
            SELECT count(*) FROM visits
            WHERE patient_key = v.patient_key AND encounter_id <> v.encounter_id
                AND admission_date <= v.admission_date AND discharge_date > v.admission_date
        ) AS starts_inside_others,
        (
            SELECT count(*) FROM vitals
            WHERE encounter_id = v.encounter_id AND recorded_at < v.admission_date
        ) AS readings_before,
        (
            SELECT count(*) FROM vitals
            WHERE encounter_id = v.encounter_id AND recorded_at > v.discharge_date
        ) AS readings_after
    FROM visits v
)
SELECT * FROM faults
WHERE ends_before_start OR starts_inside_others > 0 OR readings_before > 0 OR readings_after > 0
