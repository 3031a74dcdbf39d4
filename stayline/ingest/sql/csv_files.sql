SELECT
    file_name, source_table, load_no,
    count(*) FILTER (line_no > 1) AS record_count,
    count(reason) AS bad_records
FROM csv_lines LEFT JOIN ${csv_records} USING (file_name, line_no, source_table, load_no)
WHERE load_no IS NOT NULL AND source_table IN ('encounters', 'diagnoses', 'vitals')
GROUP BY ALL
