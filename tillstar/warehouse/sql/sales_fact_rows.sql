SELECT transaction_id, customer_id, product_id, date_id, city_id, total_amount, payment_method,
       shipping_method, delivery_time, coupon_code, sales_factor
FROM ({{keyed_transactions}})
