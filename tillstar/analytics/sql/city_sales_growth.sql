WITH months AS (
    SELECT city, strftime(transaction_date, '%Y-%m') AS month_label, {{month_number}} AS x,
           sum(amount) AS amount
    FROM ({{dated_amounts}})
    GROUP BY ALL
)
SELECT m.city, m.month_label, m.amount::DOUBLE AS total_amount,
       (m.amount - a.amount)::DOUBLE / nullif(abs(a.amount), 0)::DOUBLE AS month_growth,
       (m.amount - b.amount)::DOUBLE / nullif(abs(b.amount), 0)::DOUBLE AS year_growth,
       (sum(m.amount) OVER (PARTITION BY m.city, m.x // 12 ORDER BY m.x))::DOUBLE AS ytd_amount
FROM months m
LEFT JOIN months a ON a.city IS NOT DISTINCT FROM m.city AND a.x = m.x - 1
LEFT JOIN months b ON b.city IS NOT DISTINCT FROM m.city AND b.x = m.x - 12
