WITH transactions AS ({{accepted_export}})
{{shipping_fact_rows}}
