WITH totals AS (
    SELECT
        year(admission_date) AS admission_year, patient_key,
        count(*) AS stays,
        count(*) FILTER (is_readmitted) AS readmitted,
        sum(greatest(date_diff('day', admission_date, discharge_date), 0))::bigint AS hospital_days
    FROM ${outcomes}
    GROUP BY ALL
)
SELECT
    admission_year,
    row_number() OVER (
        PARTITION BY admission_year ORDER BY readmitted DESC, stays DESC, patient_key
    ) AS place,
    patient_key, stays, readmitted, hospital_days
FROM totals
WHERE readmitted > 0
QUALIFY place <= 100
