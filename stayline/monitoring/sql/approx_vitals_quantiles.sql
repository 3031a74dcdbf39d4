WITH sorted AS (
    SELECT
        measure,
        date_trunc('month', recorded_at)::date AS recorded_month,
        list_sort(list(value)) AS v
    FROM vitals UNPIVOT (value FOR measure IN (heart_rate, sp_02))
    GROUP BY measure, ROLLUP (recorded_month)
)
SELECT
    measure, recorded_month,
    p::bigint AS percent,
    len(v) AS value_count,
    v[ceil(p * len(v) / 100)::bigint] AS estimate
FROM sorted, unnest([1, 5, 25, 50, 75, 95, 99]) percents (p)
