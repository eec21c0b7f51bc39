SELECT DISTINCT transaction_date, {{day_key}} AS date_id, year(transaction_date)::INTEGER AS year,
       month(transaction_date)::INTEGER AS month, day(transaction_date)::INTEGER AS day
FROM ({{dated_transactions}})
