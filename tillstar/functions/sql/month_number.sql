(year(transaction_date) * 12 + month(transaction_date) - 1)
