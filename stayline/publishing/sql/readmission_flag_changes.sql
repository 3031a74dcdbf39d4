SELECT
    encounter_id,
    CASE
        WHEN o.is_readmitted IS NULL THEN 'added'
        WHEN n.is_readmitted IS NULL THEN 'removed'
        WHEN NOT o.is_readmitted THEN 'flagged'
        WHEN NOT n.is_readmitted THEN 'unflagged'
        ELSE 'days_changed'
    END AS change,
    o.days_to_readmission AS old_days,
    n.days_to_readmission AS new_days
FROM ${readmission_flags} o FULL JOIN ${updated_mart_rows} n USING (encounter_id)
WHERE o.is_readmitted IS DISTINCT FROM n.is_readmitted OR old_days IS DISTINCT FROM new_days
