SELECT * EXCLUDE (file_name, line_text, reject_reason), reject_reason IS NULL AS is_valid
FROM ({{checked_export}})
