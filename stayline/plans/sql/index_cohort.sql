-- The stays: distinct encounters that are not elective.
SELECT DISTINCT * FROM encounters WHERE admission_type <> 'Elective'
