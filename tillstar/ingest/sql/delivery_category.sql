SELECT row_ordinal, {{speed_category}} AS delivery_category, {{stated_duration}} AS duration
FROM shop_transactions
