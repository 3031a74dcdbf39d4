SELECT
    date_trunc('month', admission_date)::date AS admission_month,
    count(*) AS row_count,
    count(DISTINCT patient_key) AS patients,
    count(*) FILTER (is_readmitted) AS readmitted,
    count(*) - count(discharge_date) AS open_stays,
    count(*) - count(avg_heart_rate_final_24h) AS without_heart_rate,
    sum(dx_count)::bigint AS dx_total
FROM ${mart_rows}
GROUP BY ALL
