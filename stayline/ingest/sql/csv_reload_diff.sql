WITH compared AS (
    SELECT
        source_table, load_no,
        row_number() OVER (PARTITION BY source_table ORDER BY load_no DESC) AS age
    FROM ${load_all_sources}
    WHERE accepted
    QUALIFY age <= 2 AND count(*) OVER (PARTITION BY source_table) >= 2
),
typed AS (
    SELECT
        source_table, texts[1] AS record_id, age,
        to_json((texts[:if(source_table = 'vitals', 3, 4)], times, numbers))::text AS record
    FROM ${csv_records} JOIN compared USING (source_table, load_no)
)
SELECT
    source_table, record_id,
    CASE
        WHEN max(age) = 1 THEN 'added'
        WHEN min(age) = 2 THEN 'removed'
        ELSE 'changed'
    END AS change,
    count(*) FILTER (age = 2) AS old_rows,
    count(*) FILTER (age = 1) AS new_rows
FROM typed
GROUP BY source_table, record_id
HAVING list_sort(list(DISTINCT record) FILTER (age = 1))
    IS DISTINCT FROM list_sort(list(DISTINCT record) FILTER (age = 2))
