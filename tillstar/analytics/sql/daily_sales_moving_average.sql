WITH sales AS ({{dated_amounts}}), calendar AS (
    SELECT payment_method,
           unnest(generate_series(
               min(transaction_date), max(transaction_date), INTERVAL 1 DAY
           ))::DATE
               AS sales_date
    FROM sales
    GROUP BY payment_method
), days AS (
    SELECT c.payment_method, sales_date, coalesce(sum(amount), 0) AS amount
    FROM calendar c
    LEFT JOIN sales s
        ON s.payment_method IS NOT DISTINCT FROM c.payment_method AND transaction_date = sales_date
    GROUP BY ALL
)
SELECT payment_method, sales_date, amount::DOUBLE AS total_amount,
       (sum(amount) OVER one_week)::DOUBLE / count(*) OVER one_week AS avg_7d,
       (sum(amount) OVER four_weeks)::DOUBLE / count(*) OVER four_weeks AS avg_28d
FROM days
WINDOW one_week AS (PARTITION BY payment_method ORDER BY sales_date ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY payment_method ORDER BY sales_date ROWS 27 PRECEDING)
