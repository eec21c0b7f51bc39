SELECT transaction_id, customer_id, date_id, payment_method_id, coupon_id,
       total_amount, sales_factor
FROM ({{keyed_transactions}})
