WITH outcomes AS ${outcomes},
calendar AS (
    SELECT unnest(generate_series(min(anchor)::date, max(anchor)::date, INTERVAL 1 DAY))::date
        AS anchor_day
    FROM outcomes
)
SELECT
    anchor_day,
    count(*) FILTER (anchor::date = anchor_day) AS stays,
    count(*) FILTER (anchor::date = anchor_day AND is_readmitted) AS readmitted,
    count(anchor) AS stays_90d,
    count(*) FILTER (is_readmitted) AS readmitted_90d,
    readmitted_90d / nullif(stays_90d, 0) AS rate_90d
FROM calendar LEFT JOIN outcomes ON anchor::date BETWEEN anchor_day - 89 AND anchor_day
GROUP BY anchor_day
