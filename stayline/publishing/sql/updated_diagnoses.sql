SELECT * FROM diagnoses ANTI JOIN diagnosis_updates USING (diagnosis_id)
UNION ALL
SELECT * EXCLUDE (update_id, received_at, is_deleted)
FROM diagnosis_updates
QUALIFY row_number() OVER (PARTITION BY diagnosis_id ORDER BY update_id DESC) = 1 AND NOT is_deleted
