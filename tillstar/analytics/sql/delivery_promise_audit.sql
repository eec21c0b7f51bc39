WITH texts AS (
    SELECT shipping_method, {{speed_category}} AS delivery_category, lower(delivery_time) AS text,
           regexp_extract_all(
               text, '[0-9]+(?:[.,][0-9]+)? *(?:jam|hour|hari|day|minggu|week)'
           ) AS waits
    FROM ({{dated_transactions}})
), promises AS (
    SELECT *, greatest(
               list_max([
                   replace(regexp_extract(wait, '[0-9.,]+'), ',', '.')::DOUBLE
                       * if(regexp_matches(wait, 'minggu|week'), 7, 1)
                       / if(regexp_matches(wait, 'jam|hour'), 24, 1)
                   FOR wait IN waits
               ]),
               CASE
                   WHEN contains(text, 'seminggu') THEN 7
                   WHEN regexp_matches(text, 'besok|next day') THEN 1
                   WHEN regexp_matches(text, 'hari ini|same day') THEN 0
               END
           ) AS days
    FROM texts
)
SELECT shipping_method, delivery_category,
       CASE
           WHEN days <= 1 THEN 'Cepat' WHEN days <= 3 THEN 'Sedang' WHEN days > 3 THEN 'Lambat'
           ELSE 'Tidak Diketahui'
       END AS promised_category,
       count(*) AS n_shipments, avg(days) AS avg_promised_days
FROM promises
GROUP BY ALL
