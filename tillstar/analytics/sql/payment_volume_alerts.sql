WITH observed AS (
    SELECT payment_method, transaction_date AS sales_date, count(*) AS n
    FROM ({{dated_transactions}})
    GROUP BY ALL
), calendar AS (
    SELECT payment_method,
           unnest(generate_series(
               min(sales_date), (SELECT max(sales_date) FROM observed), INTERVAL 1 DAY
           ))::DATE AS sales_date,
           0 AS n
    FROM observed
    GROUP BY payment_method
), days AS (
    SELECT payment_method, sales_date, max(n) AS n_transactions
    FROM (FROM observed UNION ALL FROM calendar)
    GROUP BY ALL
), compared AS (
    SELECT *, median(n_transactions) OVER earlier AS usual_transactions
    FROM days
    WINDOW earlier AS (
        PARTITION BY payment_method, dayofweek(sales_date) ORDER BY sales_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier >= 4
)
SELECT *, if(n_transactions < usual_transactions, 'drop', 'surge') AS alert
FROM compared
WHERE (n_transactions * 1.4e0 < usual_transactions OR n_transactions > usual_transactions * 1.4e0)
  AND abs(n_transactions - usual_transactions) > 4 * sqrt(usual_transactions + 1)
