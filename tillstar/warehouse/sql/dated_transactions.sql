SELECT * FROM shop_transactions WHERE transaction_date IS NOT NULL
