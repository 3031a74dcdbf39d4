SELECT
    encounter_type, admission_type, is_readmitted,
    count(*) AS stays,
    avg(length) AS mean_hours,
    quantile_cont(length, 0.25) AS p25_hours,
    quantile_cont(length, 0.5) AS p50_hours,
    quantile_cont(length, 0.75) AS p75_hours,
    quantile_cont(length, 0.95) AS p95_hours
FROM (
    SELECT *, date_diff('microsecond', admission_date, discharge_date) / 3.6e9 AS length
    FROM ${outcomes}
)
WHERE length >= 0
GROUP BY ALL
