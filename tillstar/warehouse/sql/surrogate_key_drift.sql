WITH earlier AS (
    WITH transactions AS (
        SELECT row_number() OVER (ORDER BY id) AS row_ordinal,
               * REPLACE (nullif(coupon_code, '') AS coupon_code)
        FROM purchase_records
    )
    {{open_members}}
), later AS (
    WITH transactions AS (
        SELECT * REPLACE (nullif(coupon_code, '') AS coupon_code) FROM ({{dated_transactions}})
    )
    {{open_members}}
)
SELECT coalesce(e.dimension, l.dimension) AS dimension, coalesce(e.member, l.member) AS member,
       e.member_id AS old_key, l.member_id AS new_key,
       CASE
           WHEN old_key IS NULL THEN 'added'
           WHEN new_key IS NULL THEN 'dropped'
           WHEN old_key = new_key THEN 'same'
           ELSE 'moved'
       END AS status
FROM earlier e
FULL JOIN later l ON e.dimension = l.dimension AND e.member IS NOT DISTINCT FROM l.member
