SELECT *, {{exact_amount}} AS amount FROM ({{dated_transactions}}) WHERE isfinite(total_amount)
