WITH transactions AS ({{dated_transactions}})
SELECT row_ordinal, transaction_id, date_id, city_id, payment_method_id, shipping_method_id,
       coupon_id, delivery_category_id
FROM ({{keyed_transactions}})
