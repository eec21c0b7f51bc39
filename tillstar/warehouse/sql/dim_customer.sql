SELECT DISTINCT customer_id FROM ({{dated_transactions}})
