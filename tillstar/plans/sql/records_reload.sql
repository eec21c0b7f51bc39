WITH cells AS ({{export_records}})
SELECT row_ordinal AS id, * EXCLUDE (row_ordinal, reject_reason)
FROM ({{conformed_cells}})
WHERE reject_reason IS NULL
