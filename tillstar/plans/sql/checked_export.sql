-- The export's records as the marts type them, each with its first fault.
WITH cells AS ({{export_records}})
SELECT row_ordinal, transaction_id_value AS transaction_id, customer_id_value AS customer_id,
       loose_date AS transaction_date, total_amount_value AS total_amount, payment_method,
       shipping_method, delivery_time, coupon_code, city, product_id_value AS product_id,
       sales_factor_value AS sales_factor, file_name, line_text,
       CASE
           WHEN is_broken THEN 'record:broken'
           WHEN c.transaction_date IS NULL THEN 'transaction_date:missing'
           ELSE CASE
               WHEN loose_date IS NULL THEN 'transaction_date'
               WHEN c.transaction_id IS NOT NULL AND transaction_id_value IS NULL
                   THEN 'transaction_id'
               WHEN c.customer_id IS NOT NULL AND customer_id_value IS NULL THEN 'customer_id'
               WHEN c.total_amount IS NOT NULL AND total_amount_value IS NULL THEN 'total_amount'
               WHEN c.product_id IS NOT NULL AND product_id_value IS NULL THEN 'product_id'
               WHEN c.sales_factor IS NOT NULL AND sales_factor_value IS NULL THEN 'sales_factor'
           END || ':malformed'
       END AS reject_reason
FROM ({{parsed_cells}}) c
