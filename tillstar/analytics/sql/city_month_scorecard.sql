WITH marked AS (
    SELECT *, strftime(transaction_date, '%Y-%m') AS month_label,
           min(row_ordinal) OVER (PARTITION BY city) AS city_id,
           count(payment_method) OVER (PARTITION BY city, {{month_number}}, payment_method)
               AS n_paid_so
    FROM ({{dated_transactions}})
)
SELECT city_id, month_label, city, count(*) AS n_transactions,
       sum({{exact_amount}})::DOUBLE AS total_amount,
       count(*) FILTER (coupon_code NOT IN ('', 'NO_COUPON')) / count(*) AS coupon_share,
       first(payment_method ORDER BY n_paid_so DESC, payment_method) AS top_payment_method,
       count(*) FILTER ({{speed_category}} = 'Lambat') / count(*) AS slow_share
FROM marked
GROUP BY city_id, month_label, city
