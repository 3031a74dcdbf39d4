SELECT * FROM ${later_visits}
WHERE return_is_stay AND delay <= INTERVAL 720 HOUR AND (NOT is_open OR shared_codes > 0)
