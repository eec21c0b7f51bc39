WITH incoming AS (
    SELECT * EXCLUDE (entered_at) REPLACE (coalesce(coupon_code, '') AS coupon_code)
    FROM transaction_feed
    WHERE COLUMNS('_id$|transaction_date|total_amount|sales_factor') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq_no DESC) = 1
)
SELECT r.id, i.* EXCLUDE (seq_no), 'updated' AS action
FROM purchase_records r JOIN incoming i ON i.transaction_id = r.transaction_id
UNION ALL
SELECT *, 'kept' FROM purchase_records ANTI JOIN incoming USING (transaction_id)
UNION ALL
SELECT seq_no + (SELECT coalesce(max(id), 0) FROM purchase_records), * EXCLUDE (seq_no), 'inserted'
FROM incoming ANTI JOIN purchase_records USING (transaction_id)
