SELECT
    date_trunc('hour', received_at) AS received_hour,
    count(*) AS readings,
    count(*) - count(heart_rate) AS missing_heart_rate,
    count(*) - count(sp_02) AS missing_spo2,
    count(*) FILTER (heart_rate NOT BETWEEN 30 AND 250 OR sp_02 NOT BETWEEN 50 AND 100)
        AS out_of_range,
    count(*) FILTER (received_at > recorded_at + INTERVAL 24 HOUR) AS late,
    out_of_range = 0 AS passed
FROM (SELECT DISTINCT * FROM vital_updates WHERE NOT is_deleted)
GROUP BY 1
