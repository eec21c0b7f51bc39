SELECT *, count(*) OVER same AS n_copies,
       count(DISTINCT (customer_id, transaction_date, total_amount, payment_method, shipping_method,
                       delivery_time, coupon_code, city, product_id, sales_factor)) OVER same
           AS n_versions
FROM shop_transactions
WINDOW same AS (PARTITION BY transaction_id, if(transaction_id IS NULL, row_ordinal, NULL))
QUALIFY row_ordinal = max(row_ordinal) OVER same
