SELECT unnest([1, 2]) AS run, table_name, n_rows FROM ({{mart_publish}})
UNION ALL
SELECT 3, table_name, n_rows FROM ({{warehouse_daily_refresh}})
