WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS first_bad_record
    FROM ${csv_records}
),
first_faults AS (
    SELECT file_name, first_bad_record, reason, column_name, line_text
    FROM numbered
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
)
SELECT *
FROM ${csv_files}
SEMI JOIN (FROM ${load_all_sources} WHERE NOT accepted) USING (source_table, load_no)
LEFT JOIN first_faults USING (file_name)
