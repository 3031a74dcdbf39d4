WITH stays AS ${index_cohort},
subjects AS (
    SELECT encounter_type, discharge_date, (
        SELECT min(admission_date) FROM stays
        WHERE patient_key = s.patient_key AND encounter_id <> s.encounter_id
            AND admission_date > s.discharge_date AND admission_date < '2026-01-01'
    ) AS event
    FROM stays s
    WHERE discharge_date < '2026-01-01'
),
daily AS (
    SELECT
        encounter_type,
        date_diff('day', discharge_date, coalesce(event, '2026-01-01')) AS follow_up_day,
        (sum(count(*)) OVER (PARTITION BY encounter_type ORDER BY follow_up_day DESC))::bigint
            AS at_risk,
        count(event) AS returned,
        count(*) - count(event) AS censored
    FROM subjects
    GROUP BY 1, 2
)
SELECT
    *,
    product(1 - returned / at_risk) OVER (PARTITION BY encounter_type ORDER BY follow_up_day)
        AS survival
FROM daily
