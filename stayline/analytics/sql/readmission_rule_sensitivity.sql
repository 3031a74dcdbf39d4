WITH variants AS (
    SELECT unnest(['standard', 'primary_code', 'no_code_test', 'elective_returns']) AS variant
),
earliest AS (
    SELECT variant, encounter_id, min(days_to_return) AS here
    FROM variants, ${later_visits}
    WHERE delay <= INTERVAL 720 HOUR
        AND (return_is_stay OR variant = 'elective_returns')
        AND (
            NOT is_open OR variant = 'no_code_test'
            OR if(variant = 'primary_code', shared_primary_codes, shared_codes) > 0
        )
    GROUP BY ALL
)
SELECT
    variant,
    count(encounter_id) AS stays,
    count(here) AS readmitted,
    count(here) FILTER (standard IS NULL) AS gained,
    count(standard) FILTER (here IS NULL) AS lost,
    count(*) FILTER (here <> standard) AS days_changed
FROM variants
LEFT JOIN ${index_cohort} ON true
LEFT JOIN earliest USING (variant, encounter_id)
LEFT JOIN (
    SELECT encounter_id, here AS standard FROM earliest WHERE variant = 'standard'
) USING (encounter_id)
GROUP BY variant
