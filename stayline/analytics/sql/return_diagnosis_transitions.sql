SELECT
    i.lead_code AS index_code,
    r.lead_code AS return_code,
    count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY i.lead_code) AS share,
    avg(days_to_readmission) AS mean_days
FROM ${outcomes} s
JOIN ${lead_codes} i ON i.encounter_id = s.encounter_id
JOIN ${lead_codes} r ON r.encounter_id = s.return_encounter_id
GROUP BY 1, 2
