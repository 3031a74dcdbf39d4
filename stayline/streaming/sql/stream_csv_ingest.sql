SELECT *, if(bad_records = 0, record_count, 0) AS loaded_rows FROM ${csv_files}
