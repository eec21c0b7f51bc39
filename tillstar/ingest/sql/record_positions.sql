SELECT id, transaction_id, row_number() OVER (ORDER BY id) AS row_ordinal FROM purchase_records
