WITH checked AS ({{checked_export}}), transactions AS (FROM checked WHERE reject_reason IS NULL)
SELECT *, (SELECT count(reject_reason) FROM checked) AS n_rejected FROM ({{mart_table_sizes}})
