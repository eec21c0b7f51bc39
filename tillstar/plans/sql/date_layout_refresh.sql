WITH cells AS ({{export_records}}), parts AS (
    SELECT *,
           regexp_extract(transaction_date, '^ *(\d\d?)/(\d\d?)/(\d{4}) *$', ['i', 'j', 'y']) AS a,
           regexp_extract(transaction_date, '^ *(\d{4})(\d\d)(\d\d) *$', ['y', 'm', 'd']) AS b
    FROM ({{parsed_cells}}), (VALUES ('day_first'), ('month_first')) orders(date_order)
    WHERE (transaction_id IS NULL) = (transaction_id_value IS NULL)
      AND (customer_id IS NULL) = (customer_id_value IS NULL)
      AND (product_id IS NULL) = (product_id_value IS NULL)
      AND (total_amount IS NULL) = (total_amount_value IS NULL)
      AND (sales_factor IS NULL) = (sales_factor_value IS NULL)
), dated AS (
    SELECT * REPLACE (coalesce(
        loose_date,
        TRY_CAST(nullif(a.y, '0000') || '-'
                 || if(date_order = 'day_first', a.j || '-' || a.i, a.i || '-' || a.j) AS DATE),
        TRY_CAST(nullif(b.y, '0000') || '-' || b.m || '-' || b.d AS DATE)
    ) AS transaction_date)
    FROM parts
)
SELECT date_order, row_ordinal, transaction_id_value AS transaction_id, {{day_key}} AS date_id,
       min(row_ordinal) OVER (PARTITION BY date_order, city) AS city_id,
       total_amount_value AS total_amount
FROM dated
WHERE transaction_date IS NOT NULL
