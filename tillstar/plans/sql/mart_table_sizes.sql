-- The fifteen tables that the relation "transactions" gives.
SELECT sizes.*
FROM (
    SELECT count(*) AS n_facts,
           count(DISTINCT transaction_date) AS n_dates,
           count(DISTINCT [customer_id]) AS n_customers,
           count(DISTINCT [product_id]) AS n_products,
           count(DISTINCT [city]) AS n_cities,
           count(DISTINCT [payment_method]) AS n_methods,
           count(DISTINCT coalesce(coupon_code, 'NO_COUPON')) AS n_coupons,
           count(DISTINCT [shipping_method]) AS n_carriers,
           count(DISTINCT {{speed_category}}) AS n_categories
    FROM transactions
), LATERAL (VALUES
    ('sales', 'dim_date', n_dates),
    ('sales', 'dim_customer', n_customers),
    ('sales', 'dim_product', n_products),
    ('sales', 'dim_city', n_cities),
    ('sales', 'fact_sales', n_facts),
    ('payment', 'dim_date_payment', n_dates),
    ('payment', 'dim_customer_payment', n_customers),
    ('payment', 'dim_payment_method', n_methods),
    ('payment', 'dim_coupon', n_coupons),
    ('payment', 'fact_payment', n_facts),
    ('shipping', 'dim_date_shipping', n_dates),
    ('shipping', 'dim_city_shipping', n_cities),
    ('shipping', 'dim_shipping_method', n_carriers),
    ('shipping', 'dim_delivery_category', n_categories),
    ('shipping', 'fact_shipping', n_facts)
) sizes(mart, table_name, n_rows)
