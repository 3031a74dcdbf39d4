WITH loads AS (
    SELECT
        source_table, load_no,
        count(*) AS file_count,
        sum(record_count)::bigint AS record_count,
        sum(bad_records)::bigint AS bad_records,
        sum(bad_records) = 0 AS accepted
    FROM ${csv_files}
    GROUP BY source_table, load_no
)
SELECT *, coalesce((
    SELECT arg_max(record_count, load_no) FROM loads
    WHERE source_table = this.source_table AND load_no <= this.load_no AND accepted
), 0) AS table_rows
FROM loads this
