WITH copies AS (
    SELECT 'extract' AS side, * FROM shop_transactions
    UNION ALL
    SELECT 'records', * FROM purchase_records
), last_rows AS (
    SELECT * REPLACE (
               nullif(coupon_code, '') AS coupon_code,
               nullif(city, 'nan') AS city,
               nullif(payment_method, 'nan') AS payment_method,
               nullif(shipping_method, 'nan') AS shipping_method,
               nullif(delivery_time, 'nan') AS delivery_time
           ),
           count(*) OVER same AS n
    FROM copies
    WHERE transaction_id IS NOT NULL
    WINDOW same AS (PARTITION BY side, transaction_id)
    QUALIFY row_ordinal = max(row_ordinal) OVER same
), compared AS (
    SELECT transaction_id, coalesce(e.n, 0) AS n_extract, coalesce(r.n, 0) AS n_records,
           if(e.n + r.n IS NULL, NULL, nullif(concat_ws(',',
               if(e.city IS DISTINCT FROM r.city, 'city', NULL),
               if(e.coupon_code IS DISTINCT FROM r.coupon_code, 'coupon_code', NULL),
               if(e.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
               if(e.delivery_time IS DISTINCT FROM r.delivery_time, 'delivery_time', NULL),
               if(e.payment_method IS DISTINCT FROM r.payment_method, 'payment_method', NULL),
               if(e.product_id IS DISTINCT FROM r.product_id, 'product_id', NULL),
               if(e.sales_factor IS DISTINCT FROM r.sales_factor, 'sales_factor', NULL),
               if(e.shipping_method IS DISTINCT FROM r.shipping_method, 'shipping_method', NULL),
               if(e.total_amount IS DISTINCT FROM r.total_amount, 'total_amount', NULL),
               if(e.transaction_date IS DISTINCT FROM r.transaction_date, 'transaction_date', NULL)
           ), '')) AS changed_columns
    FROM (FROM last_rows WHERE side = 'extract') e
    FULL JOIN (FROM last_rows WHERE side = 'records') r USING (transaction_id)
)
SELECT transaction_id,
       CASE
           WHEN n_records = 0 THEN 'only_extract'
           WHEN n_extract = 0 THEN 'only_records'
           WHEN changed_columns IS NOT NULL THEN 'changed'
           WHEN n_extract <> n_records THEN 'count_differs'
       END AS status,
       n_extract, n_records, changed_columns
FROM compared
WHERE status IS NOT NULL
