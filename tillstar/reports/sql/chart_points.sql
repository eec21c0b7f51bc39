-- The six charts of the relation "records".
SELECT report, row_number() OVER (PARTITION BY report ORDER BY label NULLS FIRST) AS sort_pos,
       label, value, prediction
FROM (
    SELECT 'monthly_sales', * FROM ({{fitted_months}})
    UNION ALL
    SELECT 'sales_by_city', city, sum({{exact_amount}})::DOUBLE, NULL FROM records GROUP BY 2
    UNION ALL
    SELECT 'avg_amount_by_payment', payment_method,
           round_even(sum({{exact_amount}})::DOUBLE / count({{exact_amount}}) * 100, 0) / 100, NULL
    FROM records GROUP BY 2
    UNION ALL
    SELECT 'avg_duration_by_shipping', shipping_method,
           round_even(avg({{stated_duration}}) * 100, 0) / 100, NULL
    FROM records GROUP BY 2
    UNION ALL
    SELECT 'delivery_distribution', delivery_time, count(*), NULL FROM records GROUP BY 2
    UNION ALL
    SELECT 'coupon_usage', 'Menggunakan Kupon', count(nullif(coupon_code, '')), NULL FROM records
    UNION ALL
    SELECT 'coupon_usage', 'Tidak Menggunakan Kupon',
           count(*) - count(nullif(coupon_code, '')), NULL
    FROM records
) points(report, label, value, prediction)
