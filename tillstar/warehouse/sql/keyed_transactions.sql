-- The relation "transactions" with the keys of all three stars.
SELECT *, {{day_key}} AS date_id,
       min(row_ordinal) OVER (PARTITION BY city) AS city_id,
       min(row_ordinal) OVER (PARTITION BY payment_method) AS payment_method_id,
       min(row_ordinal) OVER (PARTITION BY shipping_method) AS shipping_method_id,
       min(row_ordinal) OVER (PARTITION BY coalesce(coupon_code, 'NO_COUPON')) AS coupon_id,
       min(row_ordinal) OVER (PARTITION BY {{speed_category}}) AS delivery_category_id
FROM transactions
