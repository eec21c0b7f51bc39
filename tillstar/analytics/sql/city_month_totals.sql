SELECT city, {{month_number}} AS x, sum({{exact_amount}})::DOUBLE AS y
FROM purchase_records
WHERE isfinite(total_amount)
GROUP BY ALL
