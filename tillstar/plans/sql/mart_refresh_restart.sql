WITH transactions AS ({{accepted_export}})
SELECT transaction_id, customer_id, transaction_date, payment_method_id, payment_method, coupon_id,
       coalesce(coupon_code, 'NO_COUPON') AS coupon_code, total_amount
FROM ({{keyed_transactions}})
