SELECT * EXCLUDE line_text FROM ({{export_records}})
