WITH transactions AS ({{dated_transactions}})
{{sales_fact_rows}}
