SELECT city, sum({{exact_amount}})::DOUBLE AS total_amount,
       row_number() OVER (ORDER BY city NULLS FIRST) AS sort_pos
FROM purchase_records
GROUP BY city
