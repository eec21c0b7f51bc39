WITH transactions AS ({{dated_transactions}})
{{open_members}}
UNION ALL
SELECT 'delivery_category', * FROM ({{dim_delivery_category}})
