WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS smaller,
        count(value) OVER (PARTITION BY feature) AS n
    FROM ${feature_values}
    WHERE feature NOT LIKE 'var%'
)
SELECT
    feature,
    if(value IS NULL, 0, 1 + 10 * smaller // n) AS decile,
    count(*) AS stays,
    min(value) AS low,
    max(value) AS high,
    count(*) FILTER (is_readmitted) AS readmitted,
    readmitted / stays AS rate
FROM ranked
GROUP BY 1, 2
