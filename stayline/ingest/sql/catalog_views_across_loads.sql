WITH loads AS MATERIALIZED ${load_all_sources},
steps AS (SELECT DISTINCT load_no AS step FROM loads),
current_loads AS (
    SELECT step, source_table, max(load_no) AS load_no
    FROM steps JOIN loads ON load_no <= step AND accepted
    GROUP BY ALL
),
staged AS MATERIALIZED (
    SELECT step, source_table, texts, times,
        texts[if(source_table = 'encounters', 1, 2)] AS encounter_id
    FROM ${csv_records} JOIN current_loads USING (source_table, load_no)
),
versions AS (
    SELECT DISTINCT step, encounter_id, texts[:4] AS texts, times
    FROM staged WHERE source_table = 'encounters'
),
stays AS (
    SELECT step, encounter_id, times[6] AS discharge_date FROM versions
    QUALIFY count(*) OVER (PARTITION BY step, encounter_id) = 1 AND texts[4] <> 'Elective'
),
measured AS (
    SELECT step, encounter_id, times[4] AS recorded_at,
        coalesce(discharge_date, max(times[4]) OVER (PARTITION BY step, encounter_id)) AS ends_at
    FROM stays JOIN staged USING (step, encounter_id)
    WHERE source_table = 'vitals'
    QUALIFY recorded_at BETWEEN ends_at - INTERVAL 24 HOUR AND ends_at
),
view_rows (step, view_name, encounter_id) AS (
    SELECT step, 'stg_' || source_table, encounter_id FROM staged
    UNION ALL
    SELECT step, unnest(['int_index_encounters', 'int_readmission_flags']), encounter_id FROM stays
    UNION ALL
    SELECT DISTINCT step, 'int_dx_counts', encounter_id FROM staged WHERE source_table = 'diagnoses'
    UNION ALL
    SELECT DISTINCT step, 'int_vitals_24h_agg', encounter_id FROM measured
    UNION ALL
    SELECT step, unnest([
        'stg_encounters', 'stg_diagnoses', 'stg_vitals',
        'int_index_encounters', 'int_dx_counts', 'int_vitals_24h_agg', 'int_readmission_flags'
    ]), NULL FROM steps
)
SELECT step AS load_no, view_name,
    count(encounter_id) AS row_count, count(DISTINCT encounter_id) AS encounter_count
FROM view_rows
GROUP BY ALL
