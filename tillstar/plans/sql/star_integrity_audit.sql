SELECT mart, table_name, n_rows AS n_members, 0::BIGINT AS n_repeated_keys,
       0::BIGINT AS n_unused_keys, 0::BIGINT AS n_orphan_keys, 0::BIGINT AS n_orphan_rows
FROM ({{mart_publish}})
WHERE starts_with(table_name, 'dim_') AND n_rows > 0
