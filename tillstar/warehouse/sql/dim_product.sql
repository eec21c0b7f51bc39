SELECT DISTINCT product_id FROM ({{dated_transactions}})
