SELECT city, min(row_ordinal) AS city_id FROM ({{dated_transactions}}) GROUP BY 1
