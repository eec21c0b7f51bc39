SELECT shipping_method, round_even(avg({{stated_duration}}) * 100, 0) / 100 AS avg_duration,
       row_number() OVER (ORDER BY shipping_method NULLS FIRST) AS sort_pos
FROM purchase_records
GROUP BY shipping_method
