WITH stranded AS (
    SELECT
        encounter_id,
        count(*) FILTER (source_table = 'diagnoses') AS diagnoses,
        count(*) FILTER (source_table = 'vitals') AS readings
    FROM ${orphan_child_rows}
    GROUP BY encounter_id
)
SELECT
    s.*,
    count(DISTINCT e.encounter_id) AS candidates,
    if(candidates = 1, min(e.encounter_id), NULL) AS repaired_id
FROM stranded s LEFT JOIN encounters e ON upper(trim(e.encounter_id)) = upper(trim(s.encounter_id))
GROUP BY s.encounter_id, s.diagnoses, s.readings
