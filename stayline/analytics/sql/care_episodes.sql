WITH spans AS (
    SELECT
        patient_key, encounter_id,
        admission_date AS since,
        greatest(admission_date, discharge_date) AS till,
        max(till) OVER (
            PARTITION BY patient_key ORDER BY since, encounter_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM ${index_cohort}
),
episodes AS (
    SELECT patient_key, min(since) AS episode_start, max(till) AS episode_end, count(*) AS stays
    FROM (
        SELECT *, count(*) FILTER (since > reach) OVER (
            PARTITION BY patient_key ORDER BY since
        ) AS n
        FROM spans
    )
    GROUP BY patient_key, n
)
SELECT *, coalesce(
    lead(episode_start) OVER (PARTITION BY patient_key ORDER BY episode_start)
        <= episode_end + INTERVAL 720 HOUR,
    false
) AS is_readmitted
FROM episodes
