SELECT
    date_trunc('month', admission_date)::date AS admission_month,
    count(*) AS stays,
    count(*) FILTER (is_readmitted) AS observed,
    sum(usual_rate) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM (
    SELECT *, avg(is_readmitted::int) OVER (PARTITION BY admission_type, encounter_type, dx_count)
        AS usual_rate
    FROM ${outcomes}
)
GROUP BY 1
