WITH transactions AS ({{appended_transactions}})
SELECT *, member_id NOT IN (SELECT row_ordinal FROM shop_transactions) AS is_new
FROM ({{open_members}})
