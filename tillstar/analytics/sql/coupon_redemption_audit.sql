WITH pairs AS (
    SELECT row_ordinal, t.customer_id, t.coupon_code, transaction_date, offer_id,
           greatest(valid_from - transaction_date, transaction_date - valid_to, 0) AS distance,
           CASE
               WHEN t.customer_id IS NULL THEN 'anonymous'
               WHEN arm = 'sent' AND distance = 0 THEN 'valid'
               WHEN arm = 'held_out' AND distance = 0 THEN 'held_out'
               WHEN arm = 'sent' THEN if(valid_to < transaction_date, 'expired', 'early')
               ELSE 'not_offered'
           END AS status,
           list_position(['valid', 'held_out', 'expired', 'early'], status) AS precedence
    FROM ({{dated_transactions}}) t
    LEFT JOIN coupon_offers o
        ON o.customer_id = t.customer_id AND o.coupon_code = t.coupon_code
        AND valid_from <= valid_to
    WHERE t.coupon_code NOT IN ('', 'NO_COUPON')
)
SELECT row_ordinal, customer_id, coupon_code, transaction_date, status,
       if(precedence > 0, offer_id, NULL) AS offer_id,
       if(precedence > 0, distance, NULL)::INTEGER AS days_outside
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY row_ordinal ORDER BY precedence NULLS LAST, distance, pairs.offer_id
) = 1
