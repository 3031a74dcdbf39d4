WITH judged AS (
    SELECT
        admission_type, horizon_days,
        soonest <= to_days(horizon_days) AS returned,
        anchor + to_days(horizon_days) <= '2026-01-01' AS mature
    FROM ${outcomes}
    LEFT JOIN (
        SELECT encounter_id, min(delay) AS soonest FROM ${later_visits}
        WHERE return_is_stay AND (NOT is_open OR shared_codes > 0)
        GROUP BY encounter_id
    ) USING (encounter_id)
    CROSS JOIN unnest([7, 14, 30, 60, 90]) horizons (horizon_days)
)
SELECT
    admission_type,
    horizon_days::bigint AS horizon_days,
    count(*) AS stays,
    count(*) FILTER (returned) AS readmitted,
    readmitted / stays AS rate,
    count(*) FILTER (mature) AS mature_stays,
    count(*) FILTER (mature AND returned) AS mature_readmitted,
    mature_readmitted / nullif(mature_stays, 0) AS mature_rate
FROM judged
GROUP BY 1, 2
