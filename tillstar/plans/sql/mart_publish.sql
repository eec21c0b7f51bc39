WITH transactions AS ({{dated_transactions}})
{{mart_table_sizes}}
