SELECT
    feed,
    received_at::date AS received_day,
    count(DISTINCT update_id) AS messages,
    count(*) - messages AS repeats,
    count(DISTINCT update_id) FILTER (is_deleted) AS withdrawals,
    count(DISTINCT update_id) FILTER (received_at > happened_at + INTERVAL 1 DAY)
        AS over_a_day_late,
    count(DISTINCT update_id) FILTER (received_at > happened_at + INTERVAL 30 DAY)
        AS over_30_days_late,
    max(date_diff('microsecond', happened_at, received_at)) / 3.6e9 AS max_hours_late
FROM ${feed_messages}
GROUP BY 1, 2
