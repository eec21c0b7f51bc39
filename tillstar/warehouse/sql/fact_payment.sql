WITH transactions AS ({{dated_transactions}})
{{payment_fact_rows}}
