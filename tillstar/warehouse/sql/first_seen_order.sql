SELECT dimension, member_id, min(row_ordinal) AS first_ordinal,
       row_number() OVER (PARTITION BY dimension ORDER BY min(row_ordinal)) AS sort_pos
FROM ({{dated_transactions}}),
     LATERAL (VALUES ('customer', customer_id), ('product', product_id)) m(dimension, member_id)
GROUP BY dimension, member_id
