SELECT payment_method, min(row_ordinal) AS payment_method_id
FROM ({{dated_transactions}})
GROUP BY 1
