SELECT shipping_method, min(row_ordinal) AS shipping_method_id
FROM ({{dated_transactions}})
GROUP BY 1
