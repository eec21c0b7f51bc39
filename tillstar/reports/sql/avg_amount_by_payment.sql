SELECT payment_method,
       round_even(sum({{exact_amount}})::DOUBLE / count({{exact_amount}}) * 100, 0) / 100
           AS avg_amount,
       row_number() OVER (ORDER BY payment_method NULLS FIRST) AS sort_pos
FROM purchase_records
GROUP BY payment_method
