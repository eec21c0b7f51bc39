SELECT {{speed_category}} AS delivery_category, min(row_ordinal) AS delivery_category_id
FROM ({{dated_transactions}})
GROUP BY 1
