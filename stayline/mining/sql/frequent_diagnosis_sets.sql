WITH RECURSIVE
    outcomes AS ${outcomes},
    items AS (
        SELECT DISTINCT encounter_id, is_readmitted, diagnosis_code[:3] AS category
        FROM outcomes JOIN diagnoses USING (encounter_id)
    ),
    held AS (
        SELECT encounter_id, is_readmitted, []::text[] AS categories FROM outcomes
        UNION ALL
        SELECT encounter_id, held.is_readmitted, list_append(categories, category) AS grown
        FROM held JOIN items USING (encounter_id)
        WHERE len(categories) = 0 OR category > categories[-1]
        QUALIFY count(*) OVER (PARTITION BY grown)
            >= (SELECT greatest(5, count(*) / 1000) FROM outcomes)
    )
SELECT categories, count(*) AS stays, count(*) FILTER (is_readmitted) AS readmitted
FROM held
WHERE len(categories) > 0
GROUP BY categories
