SELECT encounter_id, is_readmitted, days_to_readmission FROM ${outcomes}
