WITH transactions AS ({{dated_transactions}})
{{shipping_fact_rows}}
