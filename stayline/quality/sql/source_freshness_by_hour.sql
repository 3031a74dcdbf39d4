SELECT
    feeds.feed, checked_at,
    max(received_at) AS newest_received_at,
    count(DISTINCT update_id) FILTER (received_at > checked_at - INTERVAL 1 HOUR) AS new_updates,
    coalesce(checked_at - max(received_at) < INTERVAL 24 HOUR, false) AS passed
FROM unnest(['encounter_updates', 'diagnosis_updates', 'vital_updates']) feeds (feed)
CROSS JOIN generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-02-03', INTERVAL 1 HOUR)
    checks (checked_at)
LEFT JOIN ${feed_messages} m ON m.feed = feeds.feed AND received_at <= checked_at
GROUP BY feeds.feed, checked_at
