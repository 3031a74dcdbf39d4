SELECT * FROM vitals ANTI JOIN vital_updates USING (vital_id)
UNION ALL
SELECT * EXCLUDE (update_id, received_at, is_deleted)
FROM vital_updates
QUALIFY row_number() OVER (PARTITION BY vital_id ORDER BY update_id DESC) = 1 AND NOT is_deleted
