WITH messages AS (
    SELECT DISTINCT
        NULL::bigint AS update_id, NULL::timestamp AS received_at, false AS is_deleted, *
    FROM encounters
    UNION ALL
    SELECT DISTINCT * FROM encounter_updates u
    WHERE NOT EXISTS (
        FROM encounter_updates
        WHERE encounter_id = u.encounter_id
            AND update_id > u.update_id AND received_at < u.received_at
    )
),
changes AS (
    SELECT *, if(is_deleted, 'absent', to_json((
        patient_key, encounter_type, admission_type, admission_date, discharge_date
    ))::text) AS state
    FROM messages
    QUALIFY state <> lag(state, 1, 'absent') OVER (
        PARTITION BY encounter_id ORDER BY received_at NULLS FIRST, update_id
    )
)
SELECT
    * EXCLUDE (update_id, received_at, is_deleted, state),
    count(*) FILTER (NOT is_deleted) OVER in_order AS version_no,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY encounter_id ORDER BY received_at NULLS FIRST, update_id)
QUALIFY NOT is_deleted
