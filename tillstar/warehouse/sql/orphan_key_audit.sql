WITH loads AS (
    SELECT true AS is_fact, * FROM ({{dated_transactions}})
    UNION ALL
    SELECT false, * FROM purchase_records
), uses AS (
    SELECT is_fact, row_ordinal, k.*
    FROM loads, LATERAL (
        VALUES ('date', {{day_key}}), ('customer', customer_id), ('product', product_id)
    ) k(dimension, orphan_key)
)
SELECT dimension, orphan_key, count(*) AS n_fact_rows, min(row_ordinal) AS first_ordinal
FROM uses f
WHERE is_fact AND NOT EXISTS (
    FROM uses d
    WHERE NOT d.is_fact AND d.dimension = f.dimension
      AND d.orphan_key IS NOT DISTINCT FROM f.orphan_key
)
GROUP BY ALL
