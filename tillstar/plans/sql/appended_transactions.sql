{{dated_transactions}}
UNION ALL
SELECT DISTINCT seq_no + (SELECT coalesce(max(row_ordinal), 0) FROM shop_transactions),
       * EXCLUDE (seq_no, entered_at)
FROM transaction_feed
WHERE transaction_date IS NOT NULL
