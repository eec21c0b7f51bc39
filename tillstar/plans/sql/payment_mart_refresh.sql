WITH transactions AS ({{accepted_export}})
{{payment_fact_rows}}
