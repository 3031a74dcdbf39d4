WITH mart AS ${mart_rows},
scans AS (SELECT unnest([1, 24, 744])::bigint AS hours_after_build),
withdrawn AS (
    SELECT hours_after_build AS by_hour, encounter_id
    FROM scans JOIN encounter_updates
        ON received_at <= TIMESTAMP '2026-01-01' + to_hours(hours_after_build)
    GROUP BY ALL
    HAVING arg_max(is_deleted, update_id)
),
measures AS (
    SELECT
        hours_after_build,
        if(EXISTS (FROM mart), hours_after_build, NULL) AS freshness,
        (SELECT count(*) FROM mart WHERE patient_key IS NULL) AS missing_patient_key,
        (SELECT count(*) FROM mart WHERE encounter_id IS NULL) AS missing_encounter_id,
        (SELECT count(*) FROM mart WHERE avg_heart_rate_final_24h NOT BETWEEN 30 AND 250)
            AS invalid_avg_heart_rate,
        (SELECT count(*) FROM mart WHERE min_spo2_final_24h NOT BETWEEN 50 AND 100)
            AS invalid_min_spo2,
        (SELECT count(*) FROM mart NATURAL JOIN withdrawn WHERE by_hour = hours_after_build)
            AS encounter_id_in_source
    FROM scans
)
SELECT *, coalesce(measured < if(check_name = 'freshness', 24, 1), false) AS passed
FROM measures
UNPIVOT INCLUDE NULLS (measured FOR check_name IN (COLUMNS(* EXCLUDE (hours_after_build))))
