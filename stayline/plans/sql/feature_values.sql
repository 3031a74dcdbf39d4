-- The mart with one row per stay and feature.
SELECT encounter_id, admission_date, is_readmitted, feature, value
FROM (
    SELECT encounter_id, admission_date, is_readmitted, COLUMNS('dx_count|.*_final_24h')::double
    FROM ${mart_rows}
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('dx_count|.*_final_24h')))
