SELECT * FROM shop_transactions ORDER BY row_ordinal LIMIT 5
