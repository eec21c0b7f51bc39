SELECT 'Menggunakan Kupon' AS label, count(nullif(coupon_code, '')) AS n_transactions,
       count(coupon_code) AS n_by_null_test
FROM purchase_records
UNION ALL
SELECT 'Tidak Menggunakan Kupon', count(*) - count(nullif(coupon_code, '')),
       count(*) - count(coupon_code)
FROM purchase_records
