WITH spans AS (
    SELECT
        admission_date AS since,
        greatest(admission_date, coalesce(discharge_date, max(recorded_at))) AS till
    FROM encounters LEFT JOIN vitals USING (encounter_id)
    GROUP BY encounter_id, admission_date, discharge_date
),
moments (moment) AS (
    SELECT unnest(generate_series(min(since)::date, max(till)::date, INTERVAL 1 DAY)) FROM spans
    UNION
    SELECT since FROM spans
),
occupancy AS (
    SELECT moment, moment::date AS census_day, count(since) AS present
    FROM moments LEFT JOIN spans ON since <= moment AND moment < till
    GROUP BY moment
)
SELECT
    census_day,
    (SELECT count(*) FROM spans WHERE since::date = census_day) AS admissions,
    (SELECT count(*) FROM spans WHERE till::date = census_day) AS ends,
    max(present) FILTER (moment = census_day) AS midnight_census,
    max(present) AS peak_census
FROM occupancy
GROUP BY census_day
