SELECT * EXCLUDE (end_source) FROM ${stay_ends} JOIN ${final_24h_vitals} USING (encounter_id)
