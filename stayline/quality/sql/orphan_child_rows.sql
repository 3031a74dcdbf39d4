SELECT * FROM ${child_rows} ANTI JOIN encounters USING (encounter_id)
