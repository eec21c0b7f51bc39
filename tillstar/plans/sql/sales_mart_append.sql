WITH transactions AS ({{appended_transactions}})
SELECT row_ordinal, transaction_id, customer_id, product_id, date_id, city_id, total_amount
FROM ({{keyed_transactions}})
