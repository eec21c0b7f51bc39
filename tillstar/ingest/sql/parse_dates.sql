WITH cells AS ({{import_cells}}), parts AS (
    SELECT *,
           regexp_extract(transaction_date, '^ *(\d\d?)/(\d\d?)/(\d{4}) *$', ['d', 'm', 'y']) AS a,
           regexp_extract(transaction_date, '^ *(\d{4})(\d\d)(\d\d) *$', ['y', 'm', 'd']) AS b
    FROM ({{parsed_cells}})
)
SELECT row_ordinal, plain_date AS strict_date,
       coalesce(loose_date,
                TRY_CAST(nullif(a.y, '0000') || '-' || a.m || '-' || a.d AS DATE),
                TRY_CAST(nullif(b.y, '0000') || '-' || b.m || '-' || b.d AS DATE)) AS lenient_date
FROM parts
