SELECT coalesce(coupon_code, 'NO_COUPON') AS coupon_code, min(row_ordinal) AS coupon_id
FROM ({{dated_transactions}})
GROUP BY 1
