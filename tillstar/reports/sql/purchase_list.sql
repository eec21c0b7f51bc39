SELECT id, city, transaction_date, total_amount,
       CASE WHEN isfinite(total_amount) THEN
           concat_ws(' - ', city, transaction_date)
           || ' - Rp' || total_amount::VARCHAR::DECIMAL(38, 2)
       END AS label
FROM purchase_records
