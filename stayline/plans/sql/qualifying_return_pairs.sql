SELECT
    encounter_id AS index_encounter_id,
    return_encounter_id,
    if(is_open, 'open', 'discharged') AS path,
    days_to_return,
    shared_codes
FROM ${returns}
