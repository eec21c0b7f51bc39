SELECT transaction_id, date_id, city_id, shipping_method_id, delivery_category_id
FROM ({{keyed_transactions}})
