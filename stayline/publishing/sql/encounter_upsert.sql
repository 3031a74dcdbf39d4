SELECT DISTINCT *, NULL::bigint AS last_update_id
FROM encounters ANTI JOIN encounter_updates USING (encounter_id)
UNION ALL
SELECT * EXCLUDE (update_id, received_at, is_deleted), update_id
FROM encounter_updates
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY update_id DESC) = 1 AND NOT is_deleted
