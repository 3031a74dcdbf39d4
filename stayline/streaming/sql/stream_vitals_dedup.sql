SELECT DISTINCT * FROM vitals
