SELECT file_name, line_no, source_table, load_no, reason, column_name, line_text
FROM ${csv_records}
WHERE reason IS NOT NULL
