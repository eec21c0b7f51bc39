-- The relation "cells" with each id, number and date parsed beside its text.
SELECT *,
       if(regexp_full_match(COLUMNS('.*_id$'), ' *[+-]?\d+ *'),
          TRY_CAST(COLUMNS('.*_id$') AS BIGINT), NULL) AS "\0_value",
       if(regexp_full_match(COLUMNS('total_amount|sales_factor'),
                            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(COLUMNS('total_amount|sales_factor') AS DOUBLE)),
          TRY_CAST(COLUMNS('total_amount|sales_factor') AS DOUBLE), NULL) AS "\0_value",
       if(regexp_matches(transaction_date, '^ *0000'), NULL, TRY_CAST(
          regexp_extract(transaction_date, '^\d{4}-\d\d?-\d\d?$') AS DATE)) AS plain_date,
       if(regexp_matches(transaction_date, '^ *0000'), NULL, TRY_CAST(
          regexp_extract(transaction_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE))
           AS loose_date
FROM cells
