-- Every record of every load: its fields as text, times and numbers, and its first fault.
WITH layouts (source_table, names, kinds, required_fields) AS (
    VALUES
        ('encounters',
         'encounter_id patient_key encounter_type admission_type admission_date discharge_date',
         'text text text text time time', 5),
        ('diagnoses',
         'diagnosis_id encounter_id patient_key diagnosis_code diagnosis_seq diagnosis_date',
         'text text text text number time', 6),
        ('vitals',
         'vital_id encounter_id patient_key recorded_at heart_rate sp_02',
         'text text text time number number', 4)
),
fields AS (
    SELECT
        csv_lines.*,
        place,
        split_part(names, ' ', place) AS column_name,
        split_part(kinds, ' ', place) AS kind,
        place <= required_fields AS required,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS well_formed,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)[place] AS written,
        if(written LIKE '"%', replace(written[2:-2], '""', '"'), written) AS unquoted,
        if(unquoted IN ('', 'NULL'), NULL, unquoted) AS as_text,
        if(
            regexp_full_match(as_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
                AND as_text[:4] > '0000' AND as_text[12:13] < '24',
            try_cast(as_text AS timestamp), NULL
        ) AS as_time,
        if(
            regexp_full_match(as_text, '[+-]?\d+(\.\d+)?'),
            try_cast(try_cast(as_text AS decimal(38, 0)) AS bigint), NULL
        ) AS as_number,
        CASE
            WHEN NOT well_formed THEN 'shape'
            WHEN as_text IS NULL THEN if(required, 'missing', NULL)
            WHEN kind = 'time' AND as_time IS NULL THEN 'unreadable'
            WHEN kind = 'number' AND as_number IS NULL THEN 'unreadable'
        END AS fault
    FROM csv_lines JOIN layouts USING (source_table), range(1, 7) places (place)
    WHERE load_no IS NOT NULL AND line_no > 1
)
SELECT
    file_name, line_no, source_table, load_no, line_text,
    list(as_text ORDER BY place) AS texts,
    list(if(kind = 'time', as_time, NULL) ORDER BY place) AS times,
    list(if(kind = 'number', as_number, NULL) ORDER BY place) AS numbers,
    arg_min(fault, place) FILTER (fault IS NOT NULL) AS reason,
    arg_min(column_name, place) FILTER (fault <> 'shape') AS column_name
FROM fields
GROUP BY file_name, line_no, source_table, load_no, line_text
