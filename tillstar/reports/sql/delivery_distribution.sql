SELECT delivery_time, count(*) AS n_transactions,
       row_number() OVER (ORDER BY delivery_time NULLS FIRST) AS sort_pos
FROM purchase_records
GROUP BY delivery_time
