WITH binned AS (
    SELECT
        feature, value,
        date_trunc('month', admission_date)::date AS admission_month,
        floor(value / if(feature = 'avg_heart_rate_final_24h', 5, 1)) AS bin
    FROM ${feature_values}
    WHERE feature NOT LIKE 'var%'
),
months AS (
    SELECT
        feature, admission_month,
        count(*) AS stays,
        count(*) FILTER (value IS NULL) / count(*) AS null_share
    FROM binned
    WHERE admission_month >= '2025-01-01'
    GROUP BY ALL
),
shares AS (
    SELECT
        m.*,
        count(*) FILTER (b.admission_month = m.admission_month) AS in_month,
        count(*) FILTER (b.admission_month < '2025-01-01') AS in_baseline,
        sum(in_baseline) OVER (PARTITION BY m.feature, m.admission_month) AS baseline
    FROM months m JOIN binned b USING (feature)
    GROUP BY m.feature, m.admission_month, stays, null_share, bin
)
SELECT
    feature, admission_month, stays, null_share,
    sum((a - b) * ln(a / b)) FILTER (baseline > 0) AS psi
FROM (
    SELECT *, greatest(in_month / stays, 0.0001) AS a, greatest(in_baseline / baseline, 0.0001) AS b
    FROM shares
)
GROUP BY ALL
