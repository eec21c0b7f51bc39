SELECT * REPLACE (
    nullif(payment_method, '') AS payment_method,
    nullif(shipping_method, '') AS shipping_method,
    nullif(delivery_time, '') AS delivery_time,
    nullif(coupon_code, '') AS coupon_code,
    nullif(city, '') AS city
)
FROM shop_transactions
