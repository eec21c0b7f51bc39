-- The relation "cells" as rows for the record table.
SELECT row_ordinal, transaction_id_value AS transaction_id, customer_id_value AS customer_id,
       plain_date AS transaction_date, total_amount_value AS total_amount,
       payment_method, shipping_method, delivery_time, coalesce(coupon_code, '') AS coupon_code,
       city, product_id_value AS product_id, sales_factor_value AS sales_factor,
       fault[1] || if(fault[2] IS NULL, ':missing', ':malformed') AS reject_reason
FROM (
    SELECT *, CASE
        WHEN transaction_id_value IS NULL THEN ['transaction_id', transaction_id]
        WHEN customer_id_value IS NULL THEN ['customer_id', customer_id]
        WHEN plain_date IS NULL THEN ['transaction_date', transaction_date]
        WHEN total_amount_value IS NULL THEN ['total_amount', total_amount]
        WHEN product_id_value IS NULL THEN ['product_id', product_id]
        WHEN sales_factor_value IS NULL THEN ['sales_factor', sales_factor]
    END AS fault
    FROM ({{parsed_cells}})
)
