SELECT * FROM ({{checked_export}}) WHERE reject_reason IS NULL
