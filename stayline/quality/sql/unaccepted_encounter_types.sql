SELECT
    encounter_type,
    count(*) AS row_count,
    count(DISTINCT encounter_id) AS encounter_count,
    min(admission_date) AS first_admission,
    max(admission_date) AS last_admission
FROM encounters
WHERE encounter_type NOT IN ('Inpatient', 'Outpatient')
GROUP BY encounter_type
