WITH cells AS ({{import_cells}}), checked AS (
    SELECT c.*
    FROM ({{parsed_cells}}), LATERAL (VALUES
        ('transaction_id', transaction_id, transaction_id_value IS NULL),
        ('customer_id', customer_id, customer_id_value IS NULL),
        ('transaction_date', transaction_date, plain_date IS NULL),
        ('total_amount', total_amount, total_amount_value IS NULL),
        ('payment_method', payment_method, false),
        ('shipping_method', shipping_method, false),
        ('delivery_time', delivery_time, false),
        ('coupon_code', coupon_code, false),
        ('city', city, false),
        ('product_id', product_id, product_id_value IS NULL),
        ('sales_factor', sales_factor, sales_factor_value IS NULL)
    ) c(column_name, cell, is_unreadable)
), declared(column_name, declared_length) AS (
    VALUES ('transaction_id', NULL), ('customer_id', NULL), ('transaction_date', NULL),
           ('total_amount', NULL), ('payment_method', 100), ('shipping_method', 100),
           ('delivery_time', 50), ('coupon_code', 100), ('city', 100), ('product_id', NULL),
           ('sales_factor', NULL)
)
SELECT column_name,
       count(is_unreadable) - count(cell) AS n_missing,
       count(cell) FILTER (is_unreadable) AS n_malformed,
       count(cell) FILTER (length(cell) > declared_length) AS n_too_long,
       count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INTEGER AS max_length
FROM declared LEFT JOIN checked USING (column_name)
GROUP BY column_name
