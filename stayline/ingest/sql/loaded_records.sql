-- The records of each table's newest accepted load.
SELECT *
FROM ${csv_records}
JOIN (
    SELECT source_table, max(load_no) AS load_no FROM ${load_all_sources} WHERE accepted GROUP BY 1
) USING (source_table, load_no)
