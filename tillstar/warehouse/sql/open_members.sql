-- The cities, payment methods, carriers and coupons of the relation "transactions".
SELECT dimension, member, min(row_ordinal) AS member_id
FROM transactions, LATERAL (VALUES
    ('city', city),
    ('payment_method', payment_method),
    ('shipping_method', shipping_method),
    ('coupon', coalesce(coupon_code, 'NO_COUPON'))
) m(dimension, member)
GROUP BY ALL
