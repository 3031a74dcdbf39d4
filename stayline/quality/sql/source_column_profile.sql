WITH records (source_table, record) AS (
    SELECT 'encounters', to_json(encounters) FROM encounters
    UNION ALL
    SELECT 'diagnoses', to_json(diagnoses) FROM diagnoses
    UNION ALL
    SELECT 'vitals', to_json(vitals) FROM vitals
),
source_columns AS (
    SELECT 'encounters' AS source_table, * FROM (DESCRIBE encounters)
    UNION ALL
    SELECT 'diagnoses', * FROM (DESCRIBE diagnoses)
    UNION ALL
    SELECT 'vitals', * FROM (DESCRIBE vitals)
),
frequencies AS (
    SELECT
        source_table, column_name, column_type,
        record ->> column_name AS value,
        count(record) AS n
    FROM source_columns LEFT JOIN records USING (source_table)
    GROUP BY ALL
)
SELECT
    source_table, column_name,
    sum(n)::bigint AS row_count,
    sum(if(value IS NULL, n, 0))::bigint AS null_count,
    count(value) AS distinct_count,
    max(if(value IS NULL, 0, n)) AS top_value_rows,
    max(length(value)) FILTER (column_type = 'VARCHAR') AS max_length
FROM frequencies
GROUP BY ALL
