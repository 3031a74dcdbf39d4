WITH outcomes AS ${outcomes},
overall AS (
    SELECT count(*) AS all_stays, count(*) FILTER (is_readmitted) AS all_readmitted FROM outcomes
),
by_code AS (
    SELECT
        diagnosis_code,
        count(*) AS stays,
        count(*) FILTER (is_readmitted) AS readmitted,
        readmitted / stays AS rate,
        1.96 * 1.96 / stays AS pull,
        1.96 * sqrt((rate * (1 - rate) + pull / 4) / stays) AS margin
    FROM outcomes
    JOIN (SELECT DISTINCT encounter_id, diagnosis_code FROM diagnoses) USING (encounter_id)
    GROUP BY diagnosis_code
)
SELECT
    diagnosis_code, stays, readmitted, rate,
    if(readmitted = 0, 0, (rate + pull / 2 - margin) / (1 + pull)) AS rate_low,
    (rate + pull / 2 + margin) / (1 + pull) AS rate_high,
    rate / (nullif(all_readmitted - readmitted, 0) / (all_stays - stays)) AS rate_ratio
FROM by_code, overall
