-- The messages of all three feeds, each with the latest time that its record describes.
SELECT
    'encounter_updates' AS feed, update_id, received_at, is_deleted,
    coalesce(discharge_date, admission_date) AS happened_at
FROM encounter_updates
UNION ALL
SELECT 'diagnosis_updates', update_id, received_at, is_deleted, diagnosis_date
FROM diagnosis_updates
UNION ALL
SELECT 'vital_updates', update_id, received_at, is_deleted, recorded_at
FROM vital_updates
