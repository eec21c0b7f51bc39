(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date))::INTEGER
