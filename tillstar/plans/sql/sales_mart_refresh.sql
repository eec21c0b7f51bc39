WITH transactions AS ({{accepted_export}})
{{sales_fact_rows}}
