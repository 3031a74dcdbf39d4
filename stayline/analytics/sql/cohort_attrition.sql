WITH
    step1 AS (SELECT DISTINCT * FROM encounters),
    step2 AS (FROM step1 WHERE admission_type <> 'Elective'),
    step3 AS (FROM step2 WHERE discharge_date >= admission_date),
    step4 AS (FROM step3 WHERE discharge_date + INTERVAL 720 HOUR <= '2026-01-01'),
    step5 AS (FROM step4 SEMI JOIN diagnoses USING (encounter_id)),
    step6 AS (
        FROM step5 SEMI JOIN vitals v
            ON v.encounter_id = step5.encounter_id
            AND coalesce(heart_rate, sp_02) IS NOT NULL
            AND recorded_at BETWEEN discharge_date - INTERVAL 24 HOUR AND discharge_date
    ),
    steps (step_no, kept, patients) AS (
        SELECT 1::bigint, count(*), count(DISTINCT patient_key) FROM step1
        UNION ALL SELECT 2, count(*), count(DISTINCT patient_key) FROM step2
        UNION ALL SELECT 3, count(*), count(DISTINCT patient_key) FROM step3
        UNION ALL SELECT 4, count(*), count(DISTINCT patient_key) FROM step4
        UNION ALL SELECT 5, count(*), count(DISTINCT patient_key) FROM step5
        UNION ALL SELECT 6, count(*), count(DISTINCT patient_key) FROM step6
    )
SELECT *, coalesce(lag(kept) OVER (ORDER BY step_no) - kept, 0) AS dropped FROM steps
