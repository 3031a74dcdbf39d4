SELECT
    date_trunc('month', admission_date)::date AS admission_month, admission_type, encounter_type,
    count(*) AS stays,
    count(DISTINCT patient_key) AS patients,
    count(*) FILTER (is_readmitted) AS readmitted,
    readmitted / stays AS rate,
    avg(days_to_readmission) AS mean_days
FROM ${outcomes}
GROUP BY CUBE (admission_month, admission_type, encounter_type)
HAVING count(*) > 0
