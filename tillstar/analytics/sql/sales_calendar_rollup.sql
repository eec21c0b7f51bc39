SELECT CASE grouping(year, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
       END AS grain,
       year, month, day, count(*) AS n_transactions, count(DISTINCT customer_id) AS n_customers,
       sum({{exact_amount}})::DOUBLE AS total_amount
FROM shop_transactions JOIN ({{dim_date}}) USING (transaction_date)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
