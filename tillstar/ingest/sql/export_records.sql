WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1 AS is_header
    FROM export_lines
    WHERE regexp_matches(line_text, '[^ \t]')
), closed AS (
    SELECT *, if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS text
    FROM lines
), cut AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
               if(starts_with(c, '"'), replace(substr(c, 2, length(c) - 2), '""', '"'), c)
               FOR c IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
           ] END AS cells
    FROM closed
), records AS (
    SELECT row_number() OVER (ORDER BY r.file_name, r.line_id) AS row_ordinal,
           r.file_name, r.line_text, h.cells AS header,
           coalesce(len(r.cells) > len(h.cells), true) AS is_broken,
           [if(c IN {{missing_tokens}}, NULL, c) FOR c IN r.cells] AS present
    FROM cut r JOIN cut h ON h.file_name = r.file_name AND h.is_header
    WHERE NOT r.is_header
)
SELECT row_ordinal, file_name, line_text, is_broken,
       cells[list_position(header, 'transaction_id')] AS transaction_id,
       cells[list_position(header, 'customer_id')] AS customer_id,
       cells[list_position(header, 'transaction_date')] AS transaction_date,
       cells[list_position(header, 'total_amount')] AS total_amount,
       cells[list_position(header, 'payment_method')] AS payment_method,
       cells[list_position(header, 'shipping_method')] AS shipping_method,
       cells[list_position(header, 'delivery_time')] AS delivery_time,
       cells[list_position(header, 'coupon_code')] AS coupon_code,
       cells[list_position(header, 'city')] AS city,
       cells[list_position(header, 'product_id')] AS product_id,
       cells[list_position(header, 'sales_factor')] AS sales_factor
FROM (SELECT *, if(is_broken, NULL, present) AS cells FROM records)
