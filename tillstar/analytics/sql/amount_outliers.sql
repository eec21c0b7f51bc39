WITH amounts AS (
    FROM shop_transactions WHERE isfinite(total_amount)
), quartiles AS (
    SELECT product_id,
           list(total_amount ORDER BY total_amount)[(count(*) + 3) // 4] AS q1,
           list(total_amount ORDER BY total_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM amounts
    GROUP BY product_id
    HAVING count(*) >= 20
)
SELECT row_ordinal, transaction_id, product_id, total_amount, q1, q3,
       if(total_amount > q3, 'high', 'low') AS side
FROM amounts JOIN quartiles USING (product_id)
WHERE total_amount > q3 + 3 * (q3 - q1) OR total_amount < q1 - 3 * (q3 - q1)
